"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised once into pieces. Pieces are packed best-fit inside each task;
nearly full sequences are final, and the underfull ones go on as single items to the next,
narrower round, until one task's worth of them is left. A task never holds more than
``items_per_task`` open sequences.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import WHITE_SPACE, PrefixHash, blocks, mix
from tidemark.session import ship_package
from tidemark.sources.tables import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 12 << 20
#: Runs of white space that the split pattern would try at every length; the characters are those of ``\\s`` in it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

_WIDE_LEAD = np.zeros(256, bool)
_WIDE_LEAD[[0xE1, 0xE2, 0xE3]] = True


class _Encoder:
    """Token ids of many texts at once; each distinct stretch of text is encoded once.

    The split pattern never joins a space to what stands before it, and keeps a line break
    between two words apart, so texts can be cut there without changing their ids.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding, self.unsplit = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                       for pattern in (SPLIT_PATTERN, r"(?s:.+)"))
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def _ids(self, text: str) -> list[int]:
        """Ids of one text. The split pattern keeps a run of white space together, but for the last
        character before a word; long runs are cut out here, as it would fail on millions."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at:run.start()]) + self.unsplit.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of the stretches: single spaces and line breaks with no other white space around."""
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:] = WHITE_SPACE[data[:-1]]
        before[2:] |= data[:-2] == 0xC2  # other white space has two or three bytes
        before[3:] |= _WIDE_LEAD[data[:-3]]
        after[:-1] = (WHITE_SPACE | _WIDE_LEAD)[data[1:]] | (data[1:] == 0xC2)
        after[offsets[1:-1][offsets[1:-1] > 0] - 1] = True
        lone = ~before & ~after
        breaks = np.flatnonzero(lone & (data == 10))
        cut = lone & ((data == 32) | (data == 10))
        cut[breaks + 1] = True
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the texts' borders in them."""
        hashes, borders, places, held = [], [np.zeros(1, np.int64)], [], []
        at = count = 0
        for _, _, data, offsets in blocks(texts):
            starts = self._cuts(data, offsets)
            ends = np.append(starts[1:], len(data))
            hashes.append(mix(PrefixHash(data)(starts, ends) + (ends - starts).astype(np.uint64)))
            borders.append(np.searchsorted(starts, offsets[1:]) + count)
            places.append(np.stack([starts, ends]) + at)
            held.append(data)
            at, count = at + len(data), count + len(starts)
        if not count:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        _, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        starts, ends = np.concatenate(places, axis=1)[:, first]
        whole = np.concatenate(held)
        ids, begin, size = self._encode_stretches(whole, starts, ends)
        sizes = size[which]
        filled = np.concatenate([[0], np.cumsum(sizes)])
        picked = np.repeat(begin[which] - filled[:-1], sizes) + np.arange(filled[-1])
        return ids[picked], filled[np.concatenate(borders)]

    def _encode_stretches(self, data, starts, ends):
        """Ids of all stretches with each one's first id and number of ids.

        Most are encoded in one go with line breaks between them. Those that begin or end in other
        white space would join the break, and are encoded one by one.
        """
        odd = np.ones(len(starts), bool)
        last = ends - 1
        second = data[np.minimum(starts + 1, last)]
        lead = WHITE_SPACE | _WIDE_LEAD
        lead[0xC2] = True
        spaced = data[starts] == 32
        odd = np.where(spaced, lead[second], lead[data[starts]]) | WHITE_SPACE[data[last]]
        odd |= (data[np.maximum(last - 1, starts)] == 0xC2) | _WIDE_LEAD[data[np.maximum(last - 2, starts)]]
        whole = data.tobytes()
        plain = np.flatnonzero(~odd)
        joined = b"\n".join([whole[a:b] for a, b in zip(starts[plain].tolist(), ends[plain].tolist())])
        ids = np.array(self._ids(joined.decode()), np.uint32)
        token_starts = np.cumsum(self.sizes[ids]) - self.sizes[ids]
        lengths = (ends - starts)[plain]
        at = np.cumsum(lengths + 1) - lengths - 1
        begin, size = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        begin[plain] = np.searchsorted(token_starts, at)
        size[plain] = np.searchsorted(token_starts, at + lengths) - begin[plain]
        more = [self._ids(whole[starts[k]:ends[k]].decode()) for k in np.flatnonzero(odd)]
        size[odd] = [len(m) for m in more]
        begin[odd] = len(ids) + np.cumsum(size[odd]) - size[odd]
        return np.concatenate([ids, np.array([i for m in more for i in m], np.uint32)]), begin, size


def token_pieces(docs: DataFrame, ranks_path: str | None = None, length: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text", end_id: int = 0) -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut what is longer than ``length``.

    One row per piece: the document's id, ``piece`` from 0, ``start`` (ids before it),
    ``length`` and ``ids_crc32``. Only the first piece of a cut document may be shorter than
    ``length``. A null or empty text is the single id ``end_id``. The rank file is looked up in
    the folder ``TOKENIZER_DIR`` names where no path is given.
    """
    ship_package(docs.sparkSession)
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encoder = _Encoder(path)
        for batch in batches:
            for row, stop, _, _ in blocks(batch.column(1), CHUNK_BYTES):
                part = batch.slice(row, stop - row)
                ids, borders = encoder.encode(part.column(1))
                data, rows = memoryview(ids.astype("<u4").tobytes()), []
                for doc, a, b in zip(part.column(0).to_pylist(), borders[:-1].tolist(), borders[1:].tolist()):
                    total = b - a + 1
                    edges = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
                    for k, (c, d) in enumerate(zip(edges, edges[1:])):
                        checksum = zlib.crc32(data[4 * (a + c):4 * min(a + d, b)])
                        rows.append((doc, k, c, d - c, checksum if d < total else zlib.crc32(end, checksum)))
                types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(cut, schema)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``sizes`` grouped into bins: largest first, each into the fullest bin it fits."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set where a bin with room r is open
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        left = room - size
        if left:
            with_room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins


def pack_sequences(pieces: DataFrame, length: int = 2048, items_per_task: int = 100_000,
                   nearly_full: float = 0.995) -> DataFrame:
    """Place every piece in a sequence of at most ``length`` ids.

    Adds ``sequence_id`` and ``offset`` to the rows of ``token_pieces``; pieces of a sequence
    follow each other without gaps from offset 0. Repeated rows are packed as often as they
    occur; an empty table gives no rows. Where a whole round leaves nearly as many open
    sequences as it got (pieces that cannot share a sequence), these are final too.
    """
    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    items = materialize(pieces.select(F.col("length").alias("size"), F.array(member).alias("members")), "pieces")
    schema = "size long, members " + items.schema["members"].dataType.simpleString() + ", open boolean"
    full = length * nearly_full

    def merge(batches):
        held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if held is None or not held.num_rows:
            return
        sizes = held.column("size").to_pylist()
        bins = best_fit(sizes, length)
        order = pa.array([item for found in bins for item in found], pa.int64())
        members = held.column("members").take(order).combine_chunks()
        counts = members.value_lengths().to_numpy()
        ends, at, seen = [0], 0, 0
        for found in bins:
            at += int(counts[seen:seen + len(found)].sum())
            seen += len(found)
            ends.append(at)
        filled = [sum(sizes[item] for item in found) for found in bins]
        merged = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), members.flatten())
        out = pa.Table.from_arrays([pa.array(filled, pa.int64()), merged, pa.array([f < full for f in filled])],
                                   names=["size", "members", "open"])
        yield from out.to_batches(max_chunksize=10_000)

    final, waiting = [items.filter(F.col("size") >= full)], items.filter(F.col("size") < full)
    before = waiting.count()
    while before:
        tasks = math.ceil(before / items_per_task)
        packed = materialize(waiting.repartition(tasks).mapInArrow(merge, schema), "sequences")
        final.append(packed.filter(~F.col("open")).drop("open"))
        waiting = packed.filter("open").drop("open")
        after = waiting.count()
        if tasks == 1 or after > 0.9 * before:
            final.append(waiting)
            break
        before = after
    sequences = final[0]
    for more in final[1:]:
        sequences = sequences.unionByName(more)
    placed = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    # The offset of a member is the length of those before it in its sequence.
    running = F.aggregate("members", F.array(F.lit(0).cast("long")),
                          lambda ends, m: F.concat(ends, F.array(F.element_at(ends, -1) + m["length"])))
    rows = placed.select("sequence_id", F.explode(F.arrays_zip(F.col("members").alias("m"), running.alias("at"))).alias("r"))
    return rows.filter(F.col("r.m").isNotNull()).select("r.m.*", "sequence_id", F.col("r.at").alias("offset"))
