"""Near-duplicate documents by the Jaccard similarity of their word shingles, without losing a link.

The shingles of a document are spread over the words of a sketch and joined by XOR within each
word. A shingle that only one of two documents has changes one sketch word, so the number of
differing words never exceeds the symmetric difference, which the least similarity bounds.
Two similar documents therefore agree in one of the first few sketch words, in any fixed order,
and only documents that share such a word are compared. Documents of similar size use the same
sketch width.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.textblocks import LOWER_ASCII, PrefixHash, blocks, mix, word_spans
from tidemark.session import ship_package
from tidemark.sources.tables import materialize, stored_table

SHINGLE_WORDS = 5
#: Least similarity as a fraction; all bounds below follow from it in whole numbers.
SHARED, UNITED = 3, 4
#: Least width of a parity; larger sets have one bit for each shingle at least.
PARITY_BITS = 1024
#: Most members, and most shingles if they are compared, of a block.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 500_000
#: Sketch words that a task collects before it sends them.
HELD_WORDS = 500_000
#: A shingle in this many of the sampled documents is common, and its sketch words come last.
COMMON_AMONG, COMMON_FROM = 5000, 3

_DOC_BITS = np.uint64(12)
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(SHINGLE_WORDS)]


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 52-bit hashes, sorted within it, and the texts' borders."""
    data = LOWER_ASCII[data]
    starts, ends, before = word_spans(data, offsets)
    words = mix(PrefixHash(data)(starts, ends) + (ends - starts).astype(np.uint64))
    n = len(words)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    left = before[1:][texts] - np.arange(n)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_FACTORS):
        total[:n - k or n] += np.where(left[:n - k or n] > k, words[k:], np.uint64(0)) * factor if k < n else np.uint64(0)
    # A text with fewer words than a shingle has one of all its words.
    whole = (left >= SHINGLE_WORDS) | (np.arange(n) == before[:-1][texts])
    keys = np.unique((texts[whole].astype(np.uint64) << (np.uint64(64) - _DOC_BITS)) | (mix(total[whole]) >> _DOC_BITS))
    borders = np.searchsorted(keys, np.arange(len(offsets) - 1, dtype=np.uint64) << (np.uint64(64) - _DOC_BITS))
    return keys & np.uint64((1 << 52) - 1), np.append(borders, len(keys))


def _set_ids(shingles: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """One number per text that equal sets share."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(1)))])
    return mix(np.diff(sums[borders])).view(np.int64)


def _signatures(batches):
    for batch in batches:
        for row, end, data, offsets in blocks(batch.column(1), rows=1024):
            shingles, borders = _shingles(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(np.diff(borders)), pa.array(_set_ids(shingles, borders)),
                 _parity(shingles, borders)], names=["doc_id", "n", "node", "parity"])


def _sketch_words(shingles, borders, sizes, ids, common, larger: bool):
    """The sketch words by which each text can be found, and its set's id with each.

    Widths are set by bands of size. ``larger`` gives the words for the next band, where a text
    just below it meets longer ones.
    """
    band = np.floor(np.log2(np.maximum(sizes, 1)) / 4).astype(np.int64)
    if larger:
        above = np.floor(np.log2(np.maximum(sizes * UNITED // SHARED, 1)) / 4).astype(np.int64)
        used, band = above > band, above
    else:
        used = sizes > 0
    texts = np.repeat(np.arange(len(sizes)), sizes)
    taken = used[texts]
    texts, shingles = texts[taken], shingles[taken]
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    spread = mix(shingles + np.uint64(1))
    place = spread % (np.uint64(2) << (np.uint64(4) * (band[texts].astype(np.uint64) + np.uint64(1))))
    order = np.lexsort((place, texts))
    texts, place, spread = texts[order], place[order], spread[order]
    rare = common[np.minimum(np.searchsorted(common, shingles[order]), len(common) - 1)] != shingles[order] if len(common) else np.ones(len(order), bool)
    first = np.flatnonzero(np.r_[True, (texts[1:] != texts[:-1]) | (place[1:] != place[:-1])])
    words = mix(np.bitwise_xor.reduceat(spread, first) ^ mix(place[first] + (band[texts[first]].astype(np.uint64) << np.uint64(56))))
    rare, texts = np.logical_or.reduceat(rare, first), texts[first]
    # At most a third of the smaller set's size can differ; one word more must agree.
    order = np.lexsort((words, ~rare, texts))
    words, texts = words[order], texts[order]
    begin = np.searchsorted(texts, np.arange(len(sizes)))
    differing = sizes * (UNITED - SHARED) // SHARED
    kept = np.arange(len(words)) - begin[texts] <= differing[texts]
    found, owners = [words[kept]], [ids[texts[kept]]]
    # Where so few words are filled that all may differ, every shingle counts by itself as well.
    filled = np.bincount(texts, minlength=len(sizes))
    sparse = used & (filled <= differing)
    if sparse.any():
        every = np.repeat(np.arange(len(sizes)), sizes)[taken]
        alone = sparse[every]
        found.append(mix(shingles[alone] ^ np.uint64(0x5BD1E995) ^ (band[every[alone]].astype(np.uint64) << np.uint64(56))))
        owners.append(ids[every[alone]])
    return np.concatenate(found), np.concatenate(owners)


def _ship(words, ids, buckets):
    """Distinct (word, set) pairs as one packed row for each bucket."""
    order = np.lexsort((ids, words))
    words, ids = words[order], ids[order]
    new = np.r_[True, (words[1:] != words[:-1]) | (ids[1:] != ids[:-1])][:len(words)]
    words, ids = words[new], ids[new]
    edges = np.searchsorted(words, np.array([(k << 64) // buckets for k in range(buckets)], np.uint64))
    edges = np.append(edges, len(words))
    rows = [(k, words[a:b].tobytes(), ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                         names=["bucket", "words", "ids"])


def _sharing(batches):
    """Sets that share a sketch word: a group number, the member, and one member to compare it with."""
    words, ids = [], []
    for batch in batches:
        words += [np.frombuffer(w.as_buffer(), np.uint64) for w in batch.column(1)]
        ids += [np.frombuffer(i.as_buffer(), np.int64) for i in batch.column(2)]
    if not words:
        return
    words, ids = np.concatenate(words), np.concatenate(ids)
    order = np.lexsort((ids, words))
    words, ids = words[order], ids[order]
    new = np.r_[True, (words[1:] != words[:-1]) | (ids[1:] != ids[:-1])]
    words, ids = words[new], ids[new]
    first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    sizes = np.diff(np.append(first, len(words)))
    shared = np.repeat(sizes > 1, sizes)
    words, ids, first = words[shared], ids[shared], None
    if not len(words):
        return
    first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    # The same sets often share many words: one group of them is enough.
    sums = np.add.reduceat(mix(ids.view(np.uint64)), first)
    _, kept = np.unique(sums, return_index=True)
    sizes = np.diff(np.append(first, len(words)))
    keep = np.zeros(len(first), bool)
    keep[kept] = True
    members = np.repeat(keep, sizes)
    group, ids, sizes = np.repeat(sums, sizes)[members], ids[members], sizes[keep]
    # Groups of one cluster mostly share their smallest member, so comparisons with it repeat and are made once.
    out = pa.Table.from_arrays([pa.array(group.view(np.int64)), pa.array(ids), pa.array(np.repeat(ids[np.cumsum(sizes) - sizes], sizes)),
                                pa.array(np.repeat(sizes, sizes))], names=["grp", "node", "hub", "size"])
    yield from out.to_batches(max_chunksize=100_000)


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many documents have, from a sample of at most ``COMMON_AMONG`` documents.

    They only order the sketch words; the result is the same for any order.
    """
    def count(batches):
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                found, n = np.unique(_shingles(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(11))).limit(COMMON_AMONG)
    sample = docs.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id").select("text")
    counts = sample.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.filter(F.col("n") >= COMMON_FROM).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def _parity(shingles: np.ndarray, borders: np.ndarray) -> pa.Array:
    """Each text's shingles counted modulo 2 in slots, whose number is a power of two that grows with the set.

    Its two halves XORed are the parity of half the width.
    """
    sizes = np.diff(borders)
    bits = np.maximum(PARITY_BITS, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(bits)])
    slots = np.repeat(first[:-1], sizes) + (mix(shingles) & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(slots, minlength=first[-1]) & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array((first // 64).astype(np.int32)), pa.array(odd))


def _sets(batches):
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        for row, end, data, offsets in blocks(batch.column(1), rows=1024):
            shingles, borders = _shingles(data, offsets)
            out = pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(shingles.view(np.int64)))],
                names=["node", "shingles"])
            yield out.filter(pa.array(_set_ids(shingles, borders) == nodes[row:end]))


def _shingle_sets(needed: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, shingles`` of the needed nodes."""
    texts = docs.select("doc_id", "text").join(needed.distinct().join(nodes.select("node", "doc_id"), "node"), "doc_id").select("node", "text")
    return texts.mapInArrow(_sets, "node long, shingles array<long>")


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets that are similar enough: first by size and parity, then exactly."""
    def folded(wide: str, other: str):
        """Sets of similar size have parities of the same width or of half of it."""
        half = F.size(other)
        halves = F.zip_with(F.slice(wide, 1, half), F.slice(wide, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(wide) > half, halves).otherwise(F.col(wide))

    one, two = (nodes.select(F.col("node").alias(k), F.col("n").alias("n" + k)) for k in "ab")
    sized = pairs.join(one, "a").join(two, "b").filter(UNITED * F.least("na", "nb") >= SHARED * F.greatest("na", "nb"))
    one, two = (nodes.select(F.col("node").alias(k), F.col("parity").alias("p" + k)) for k in "ab")
    apart = F.aggregate(F.zip_with(folded("pa", "pb"), folded("pb", "pa"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    near = sized.join(one, "a").join(two, "b").filter((SHARED + UNITED) * apart <= F.col("na") + F.col("nb"))
    likely = materialize(near.select("a", "b", "na", "nb"), "likely")
    needed = likely.select(F.col("a").alias("node")).unionByName(likely.select(F.col("b").alias("node")))
    with stored_table(_shingle_sets(needed, nodes, docs), "shingle-sets") as sets:
        both = (likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))
        shared = F.size(F.array_intersect("sa", "sb"))
        found = both.filter(UNITED * shared >= SHARED * (F.col("na") + F.col("nb") - shared)).select("a", "b").distinct()
        return materialize(found, "near-links")


def _near_pairs(one: pa.StructArray, two: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two blocks of members that no link connects and whose sizes and parities allow one."""
    (ca, na, pa_), (cb, nb, pb) = [(held.field("component").to_numpy(), held.field("n").to_numpy(), held.field("parity")) for held in (one, two)]
    found = []
    widths = [np.diff(p.offsets.to_numpy()) for p in (pa_, pb)]
    for width in np.unique(widths[0]):
        for other in (width // 2, width, width * 2):
            x, y = np.flatnonzero(widths[0] == width), np.flatnonzero(widths[1] == other)
            if not len(x) or not len(y):
                continue
            near = (ca[x, None] != cb[y]) & (UNITED * np.minimum(na[x, None], nb[y]) >= SHARED * np.maximum(na[x, None], nb[y]))
            if near.any():
                least = min(width, other)
                left, right = [np.bitwise_xor.reduce(p.values.to_numpy()[p.offsets.to_numpy()[at][:, None] + np.arange(w)].reshape(len(at), -1, least), axis=1)
                               for p, at, w in ((pa_, x, width), (pb, y, other))]
                apart = np.zeros(near.shape, np.int32)
                for word in range(least):
                    apart += np.bitwise_count((left[:, None, word] ^ right[None, :, word]).view(np.uint64))
                near &= (SHARED + UNITED) * apart <= na[x, None] + nb[y]
                i, j = np.nonzero(near)
                found.append((x[i], y[j]))
    return tuple(np.concatenate(k) for k in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _connecting(one: np.ndarray, two: np.ndarray, similar=None) -> np.ndarray:
    """Positions of pairs of labels that connect all that the pairs connect: fewer than there are labels.

    With ``similar``, which tells of an array of positions which ones are links, only links count.
    """
    names, at = np.unique(np.concatenate([one, two]), return_inverse=True)
    # One order for all groups, so that groups with the same members choose the same pairs.
    rank = np.argsort(np.argsort(mix(names.view(np.uint64))))
    one, two = rank[at[:len(one)]], rank[at[len(one):]]
    label, left, chosen, tries = np.arange(len(names)), np.arange(len(one)), [np.zeros(0, np.int64)], 1
    while True:
        a, b = label[one[left]], label[two[left]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        order = np.lexsort((low, high))
        order = order[low[order] != high[order]]
        left, low, high = left[order], low[order], high[order]
        if not len(left):
            return np.concatenate(chosen)
        first = np.flatnonzero(np.r_[True, high[1:] != high[:-1]])
        if similar:
            tried = np.flatnonzero(np.arange(len(left)) - np.repeat(first, np.diff(np.append(first, len(left)))) < tries)
            good, tries = similar(left[tried]), 2 * tries
            first = tried[good][np.unique(high[tried[good]], return_index=True)[1]]
        chosen.append(left[first])
        parent = np.arange(len(names))
        parent[high[first]] = low[first]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]
        if similar:
            left = np.delete(left, tried[~good])


def _similar(one: pa.ListArray, two: pa.ListArray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether the sorted shingle sets at ``x`` of one block and at ``y`` of the other are similar enough."""
    sizes = [np.diff(sets.offsets.to_numpy())[at].astype(np.int64) for sets, at in ((one, x), (two, y))]
    # So many pairs at a time that their numbers fit above the shingles' bits.
    part = np.cumsum(np.maximum(sizes[0] + sizes[1], 256)) // BLOCK_SHINGLES
    shared = np.zeros(len(x), np.int64)
    for pairs in np.split(np.arange(len(x)), np.flatnonzero(np.diff(part)) + 1):
        keys = []
        for sets, at, size in zip((one, two), (x, y), sizes):
            size = size[pairs]
            places = np.arange(size.sum()) + np.repeat(sets.offsets.to_numpy()[at[pairs]] - np.cumsum(size) + size, size)
            keys.append(sets.values.to_numpy()[places] | np.repeat(np.arange(len(pairs)) << 52, size))
        both = np.intersect1d(*[k.view(np.uint64) for k in keys], assume_unique=True)
        shared[pairs] = np.bincount((both >> np.uint64(52)).astype(np.int64), minlength=len(pairs))
    return UNITED * shared >= SHARED * (sizes[0] + sizes[1] - shared)


def _meetings(batches):
    for batch in batches:
        for one, two in zip(*batch.columns):
            one, two = one.values, two.values
            x, y = _near_pairs(one, two)
            if len(x):
                yield one, two, x, y


def _near_components(batches):
    """Few pairs of components, which connect all those of each meeting that have near members."""
    for one, two, x, y in _meetings(batches):
        a, b = one.field("component").to_numpy()[x], two.field("component").to_numpy()[y]
        few = _connecting(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[few]), pa.array(np.maximum(a, b)[few])], names=["a", "b"])


def _connecting_links(batches):
    """Links of each meeting that connect all which its links connect."""
    for one, two, x, y in _meetings(batches):
        sets = one.field("shingles"), two.field("shingles")
        few = _connecting(one.field("component").to_numpy()[x], two.field("component").to_numpy()[y], lambda at: _similar(*sets, x[at], y[at]))
        yield pa.RecordBatch.from_arrays([one.field("node").take(pa.array(x[few])), two.field("node").take(pa.array(y[few]))], names=["a", "b"])


def _meet(members: DataFrame, most: int, weight: Column, meetings) -> DataFrame:
    """Distinct pairs ``a, b`` of ``meetings`` over each group's members, in blocks of about ``most`` by weight that meet in pairs."""
    sizes = members.groupBy("grp").agg(F.ceil(F.sum(weight) / most).alias("blocks"))
    held = members.join(sizes, "grp").groupBy("grp", F.pmod(F.xxhash64("node"), "blocks").alias("block")).agg(
        F.collect_list(F.struct(*[c for c in members.columns if c != "grp"])).alias("held"))
    with stored_table(held, "open-groups") as held:
        left = held.select("grp", F.col("block").alias("i"), F.col("held").alias("one"))
        right = held.select("grp", F.col("block").alias("j"), F.col("held").alias("two"))
        both = left.join(right, "grp").filter("i <= j").select("one", "two")
        return materialize(both.mapInArrow(meetings, "a long, b long").distinct(), "met")


def _members(groups: DataFrame, found: DataFrame, nodes: DataFrame) -> DataFrame:
    """The members, with component, size and parity, of the groups that links don't connect as a whole."""
    members = groups.join(found, "node", "left").select("grp", "node", F.coalesce("component", "node").alias("component"))
    split = members.groupBy("grp").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("grp")
    return members.join(split, "grp").join(nodes.select("node", "n", "parity"), "node")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked where their sets of five-word shingles share at least three quarters
    of their union. Words end at white space and A-Z count as lower case. A text with fewer words
    is one shingle; an empty or null text has none and no link. ``component_id`` is the smallest
    ``doc_id`` that links reach. Equal sets count as one in all comparisons.

    Sets that share a sketch word form a group. Each set is first compared with one set of its
    groups. Sets that are still apart, but near by their parities, are gathered in clusters and
    compared there. Groups and clusters return no more pairs than they need to connect their members.
    """
    spark = docs.sparkSession
    ship_package(spark)
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n long, node long, parity array<long>"), "signatures")
    nodes = signed.filter("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("parity").alias("parity"), F.min("doc_id").alias("doc_id"))
    common = _common_shingles(docs)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sketch(batches):
        words, ids, held = [], [], 0
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                shingles, borders = _shingles(data, offsets)
                own = _set_ids(shingles, borders)
                for larger in (False, True):
                    w, i = _sketch_words(shingles, borders, np.diff(borders), own, common, larger)
                    words.append(w), ids.append(i)
                    held += len(w)
                if held > HELD_WORDS:
                    yield from _ship(np.concatenate(words), np.concatenate(ids), buckets)
                    words, ids, held = [], [], 0
        if held:
            yield from _ship(np.concatenate(words), np.concatenate(ids), buckets)

    packed = docs.select("text").mapInArrow(sketch, "bucket int, words binary, ids binary").repartition(buckets, "bucket")
    groups = materialize(packed.mapInArrow(_sharing, "grp long, node long, hub long, size long"), "sharing")
    del packed  # its shuffle files can go
    # Near duplicates share many groups, so each set first meets the hub that it shares most of them with.
    hubs = (groups.filter("node != hub").groupBy("node", "hub").count()
            .groupBy("node").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")))
    # A group of two is one pair, which is compared whichever hub its sets have.
    pairs = hubs.unionByName(groups.filter("size = 2 AND node != hub").select("node", "hub"))
    first = materialize(pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(), "first-pairs")
    links = _links(first, nodes, docs)
    found = connected_components(links)

    # Components with near members form clusters, so that each set is compared in one cluster, not in all its groups.
    groups = groups.filter("size > 2").select("grp", "node")
    near = _meet(_members(groups, found, nodes), BLOCK_SETS, F.lit(1), _near_components)
    if not near.isEmpty():
        clusters = connected_components(near).select(F.col("node").alias("component"), F.col("component").alias("grp"))
        members = materialize(nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
                              .join(clusters, "component").select("grp", "node", "component", "n", "parity"), "clusters")
        members = members.join(_shingle_sets(members.select("node"), nodes, docs), "node")
        more = _meet(members, BLOCK_SHINGLES, F.greatest(F.col("n"), F.lit(BLOCK_SHINGLES // BLOCK_SETS)), _connecting_links)
        found = connected_components(links.unionByName(more))
    placed = signed.join(found, "node", "left").select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("component"))
    firsts = placed.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(firsts, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
