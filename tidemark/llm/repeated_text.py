"""Removal of long passages that occur more than once, by sorting suffixes that can repeat.

Every stretch of ``least`` bytes has an anchor: the stretch of ``ANCHOR`` bytes in it with the
smallest hash. Equal stretches have equal anchors, so the starts around one anchor are compared
only with those around its copies, and most anchors have none. Where the text around copies
differs, the suffixes from these starts are merge-sorted: prefix hashes and a binary search give
the common extension of two suffixes in a few steps, and neighbours that agree for ``least``
bytes are repeats, which a comparison of the bytes confirms.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import StretchHash, blocks, mix
from tidemark.session import ship_package
from tidemark.sources.tables import materialize

LEAST_BYTES = 400
ANCHOR = 100
#: Starts looked at together; their working arrays take about 150 bytes for each.
PIECE_STARTS = 1 << 18
PLACE_BITS = np.uint64(20)
#: Slices around copies that are gathered before whole groups of them are compared.
GATHERED_SLICES = 4000


def _pieces(data: np.ndarray, offsets: np.ndarray, least: int):
    """Yield ``(begin, bytes, offsets)`` of pieces that hold each stretch of ``least`` bytes once.

    Neighbouring pieces overlap by one byte less than that.
    """
    for begin in range(0, len(data), PIECE_STARTS):
        end = min(begin + PIECE_STARTS + least - 1, len(data))
        yield begin, data[begin:end], np.clip(offsets, begin, end) - begin


def _anchors(data: np.ndarray, offsets: np.ndarray, least: int):
    """Runs of starts with the same anchor: text, first start, last start, anchor, and two hashes.

    The first hash is the anchor's, the second that of everything the run's stretches cover.
    """
    texts = np.flatnonzero(np.diff(offsets) >= least)
    if not len(texts):
        return None
    prefix = StretchHash(data)
    at = np.arange(len(data) - ANCHOR + 1)
    # Hash above, place below: the minimum is the leftmost of the smallest.
    ranked = (mix(prefix(at, at + ANCHOR)) >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)
    width = least - ANCHOR + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(ranked)] = ranked
    rows = padded.reshape(-1, width)
    up_to, onwards = np.minimum.accumulate(rows, 1).ravel(), np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(onwards[:len(data) - least + 1], up_to[width - 1:width + len(data) - least])
    anchor = (lowest & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[offsets[texts]] += 1
    edge[offsets[texts + 1] - least + 1] -= 1
    inside = np.cumsum(edge)[:len(anchor)].astype(bool)
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    anchor = anchor[first]
    shape = ((anchor - first) << 20 | (last - first)).astype(np.uint64)
    return (np.searchsorted(offsets, first, "right") - 1, first, last, anchor, mix(prefix(anchor, anchor + ANCHOR)),
            mix(prefix(first, last + least) + mix(shape)))


def _extension(prefix: StretchHash, a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """How many bytes from ``a`` and ``b`` on agree, up to ``least``."""
    agree = np.zeros(len(a), np.int64)
    same = prefix(a, a + least) == prefix(b, b + least)
    agree[same] = least
    rest = np.flatnonzero(~same)
    a, b, length = a[rest], b[rest], np.zeros(len(rest), np.int64)
    step = 1 << (least.bit_length() - 1)
    while step:
        longer = np.minimum(length + step, least)
        length = np.where(prefix(a, a + longer) == prefix(b, b + longer), longer, length)
        step >>= 1
    agree[rest] = length
    return agree


def sort_suffixes(data: np.ndarray, prefix: StretchHash, starts: np.ndarray, groups: np.ndarray, least: int) -> np.ndarray:
    """Order of the suffixes by group, then by their first ``least`` bytes: a merge sort whose
    runs of one length are merged at the same time in all groups."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    head = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.append(head, len(groups)))
    begin, size = np.repeat(head, sizes), np.repeat(sizes, sizes)
    width = 1
    while width < sizes.max(initial=0):
        active = np.flatnonzero(size > width)
        rank = active - begin[active]
        run = rank // width
        low = np.minimum((run ^ 1) * width, size[active])
        high = np.minimum(low + width, size[active])
        other, left = low.copy(), run % 2 == 0
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = starts[order[active[open_]]], starts[order[begin[active[open_]] + middle]]
            agree = _extension(prefix, a, b, least)
            differ = agree < least
            at = np.where(differ, agree, 0)
            # Equal suffixes of the left run come first.
            before = np.where(differ, data[b + at] < data[a + at], ~left[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        moved = begin[active] + (run & ~1) * width + rank - run * width + low - other
        new = order.copy()
        new[moved] = order[active]
        order, width = new, 2 * width
    return order


def _repeats(slices: list[bytes], keys: np.ndarray, counts: np.ndarray, anchors: np.ndarray, least: int):
    """For each slice, its first and last start whose stretch another slice has too; -1 for none.

    A slice holds ``counts`` starts, and ``anchors`` tells where the shared anchor lies in it.
    """
    data = np.frombuffer(b"".join(slices), np.uint8)
    base = np.cumsum([0, *map(len, slices)])[:-1]
    owner = np.repeat(np.arange(len(slices)), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Equal stretches have the same place before the same anchor.
    _, which = np.unique(keys, return_inverse=True)
    groups = (which[owner] << 24) + (anchors[owner] - step)
    _, back, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    several = sizes[back] > 1
    owner, step, groups = owner[several], step[several], groups[several]
    first, last = np.full(len(slices), np.iinfo(np.int64).max), np.full(len(slices), -1)
    if len(owner):
        prefix, starts = StretchHash(data), base[owner] + step
        order = sort_suffixes(data, prefix, starts, groups, least)
        a, b = order[:-1], order[1:]
        alike = groups[a] == groups[b]
        a, b = a[alike], b[alike]
        alike = prefix(starts[a], starts[a] + least) == prefix(starts[b], starts[b] + least)
        a, b = a[alike], b[alike]
        # Neighbouring starts of two slices agree in one longer stretch, compared once.
        order = np.lexsort((step[a], owner[b], owner[a]))
        a, b = a[order], b[order]
        new = np.r_[True, (owner[a][1:] != owner[a][:-1]) | (owner[b][1:] != owner[b][:-1]) | (step[a][1:] != step[a][:-1] + 1)][:len(a)]
        heads = np.flatnonzero(new)
        runs = np.diff(np.append(heads, len(a)))
        for k, n in zip(heads.tolist(), runs.tolist()):
            x, y, size = starts[a[k]], starts[b[k]], n - 1 + least
            if np.array_equal(data[x:x + size], data[y:y + size]):
                for start in (a[k], b[k]):
                    first[owner[start]] = min(first[owner[start]], step[start])
                    last[owner[start]] = max(last[owner[start]], step[start] + n - 1)
    return np.where(last < 0, -1, first), last


def repeated_ranges(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``doc_id, version, start, end``: byte ranges covered by repeated stretches of ``least`` bytes.

    ``docs`` has ``doc_id, version, text``. Ranges of a document may overlap.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()

    def split(batches):
        for batch in batches:
            for row, _, data, offsets in blocks(batch.column(2), PIECE_STARTS):
                for at, piece, borders in _pieces(data, offsets, least):
                    if (found := _anchors(piece, borders, least)) is None:
                        continue
                    text, first, last, anchor, key, whole = found
                    begin, rows = offsets[text] - at, pa.array(text + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows), *[pa.array((x - begin).astype(np.int32)) for x in (first, last, anchor)],
                         pa.array(key.view(np.int64)), pa.array(whole.view(np.int64))],
                        names=["doc_id", "version", "first", "last", "anchor", "key", "whole"])

    runs = materialize(docs.select("doc_id", "version", "text").mapInArrow(
        split, f"doc_id {kind}, version long, first int, last int, anchor int, key long, whole long"), "anchor-runs")
    kinds = runs.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "first", "last", "anchor")).alias("one"))
    kinds = materialize(kinds.filter("n > 1").unionByName(
        kinds.filter("n = 1").join(runs.groupBy("key").agg(F.count("*").alias("all")).filter("all > 1").select("key"), "key")), "anchor-kinds")
    equal = runs.join(kinds.filter("n > 1").select("key", "whole"), ["key", "whole"]).select(
        "doc_id", "version", F.col("first").alias("start"), (F.col("last") + least).alias("end"))

    mixed = kinds.join(kinds.groupBy("key").agg(F.count("*").alias("k")).filter("k > 1").select("key"), "key")
    wanted = mixed.select("one.doc_id", "one.version", F.struct("key", "n", "one.first", "one.last", "one.anchor").alias("w")).groupBy(
        "doc_id", "version").agg(F.collect_list("w").alias("wanted"))

    def slice_texts(batches):
        for batch in batches:
            rows = []
            for doc, version, text, wanted in zip(*[c.to_pylist() for c in batch.columns]):
                rows += [(doc, version, w["first"], w["key"], w["n"] > 1, w["last"] - w["first"] + 1, w["anchor"] - w["first"],
                          text[w["first"]:w["last"] + least]) for w in wanted]
            types = [batch.schema.field(0).type, pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.binary()]
            for at in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at:at + 10_000]), types)],
                                                 names=["doc_id", "version", "first", "key", "known", "starts", "anchor", "slice"])

    def compare(batches):
        """Slices come sorted by key; whole keys are compared once some megabytes have gathered."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows >= GATHERED_SLICES:
                keys = held.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield ranges(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield ranges(held)

    def ranges(table):
        first, last = _repeats(table.column("slice").to_pylist(), *[table.column(c).to_numpy() for c in ("key", "starts", "anchor")], least)
        start = table.column("first").to_numpy()
        out = pa.table({"doc_id": table.column("doc_id"), "version": table.column("version"),
                        "start": pa.array((start + first).astype(np.int32)), "end": pa.array((start + last + least).astype(np.int32))})
        return out.filter(pa.array((last >= 0) & ~table.column("known").to_numpy())).combine_chunks().to_batches()[0] if (last >= 0).any() \
            and ((last >= 0) & ~table.column("known").to_numpy()).any() else pa.RecordBatch.from_pylist([], schema=out.schema)

    texts = docs.join(wanted, ["doc_id", "version"]).select("doc_id", "version", F.encode("text", "UTF-8").alias("text"), "wanted")
    slices = texts.mapInArrow(slice_texts, f"doc_id {kind}, version long, first int, key long, known boolean, starts int, anchor int, slice binary")
    partly = slices.repartition("key").sortWithinPartitions("key").mapInArrow(compare, f"doc_id {kind}, version long, start int, end int")
    return equal.unionByName(partly)


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES, keep_text: bool = True) -> DataFrame:
    """Every document without the bytes that a repeated stretch of ``least`` bytes covers.

    A stretch repeats if it starts anywhere else, in the same document too; all copies go, and
    none spans two documents. Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and,
    with ``keep_text``, the bytes left as ``kept``. A null text is empty. Rows are told apart by
    id and text, so a repeated row repeats its text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_ranges(docs, least).groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("ranges"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, ranges in zip(*[c.to_pylist() for c in batch.columns]):
                kept, at, spans = [], 0, 0
                for r in ranges or ():
                    if r["start"] > at or not spans:
                        kept.append(text[at:r["start"]])
                        spans += 1
                    at = max(at, r["end"])
                left = b"".join([*kept, text[at:]])
                rows.append((doc, len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left if keep_text else None))
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    out = docs.join(found, ["doc_id", "version"], "left").select("doc_id", F.encode("text", "UTF-8").alias("text"), "ranges").mapInArrow(cut, schema)
    return out if keep_text else out.drop("kept")
