"""Web archives with an index: one gzip member per record, found by file, offset and length.

Writing returns the index first-hand (the writer knows each record's place), so readers open
only the byte ranges they select and neighbouring ranges are fetched together.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

INDEX_SCHEMA = "archive string, offset long, length long, url string, payload_digest string"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = 1 << 64
_JOIN_GAP, _JOIN_BYTES = 64 << 10, 8 << 20


def _filesystem(uri: str):
    """A file system and path that executors reach: local, HDFS or object store."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NO_ID if page_id is None else page_id % _NO_ID)}>"


def _page_id(record_id: str | None) -> int | None:
    if record_id is None:
        return None
    number = uuid.UUID(record_id[10:-1]).int
    return None if number == _NO_ID else number - _NO_ID * (number >> 63)


def _record(page_id, url, payload: bytes, digest: str, first, date: str) -> bytes:
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = head if first is not None else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if first is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(first)}"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != stated):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            _page_id(fields.get("WARC-Refers-To")), size, stated, None if revisit else payload)


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``page_id, url, html`` with ``payload_digest`` and ``first_id``.

    ``first_id`` is set where the same payload of at least ``least_bytes`` bytes belongs to a
    smaller page id. Null html is an empty payload. Only ids and digests are grouped; the join
    that brings the mark back to the payloads is on the page id, so popular payloads spread.
    """
    body = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", body.alias("payload"), F.sha2(body, 256).alias("payload_digest"))
    shared = (pages.filter(F.length("payload") >= least_bytes).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
              .filter("first_id < last_id").drop("last_id"))
    later = (pages.filter(F.length("payload") >= least_bytes).select("page_id", "payload_digest").join(shared, "payload_digest")
             .filter("page_id > first_id").distinct())
    return pages.join(later, ["page_id", "payload_digest"], "left")


def write_archives(records: DataFrame, folder: str, archive_bytes: int = 1 << 30,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write each row of ``mark_revisits`` as a WARC record under ``folder``; return the index, lazily.

    A task writes archives of its own under new names and starts another beyond
    ``archive_bytes``. A repeated task leaves files that no index row names, so store the index
    before reading. Control characters in a url are percent-encoded.
    """
    ship_package(records.sparkSession)

    def write(batches):
        files, path = _filesystem(folder)
        files.create_dir(path, recursive=True)
        out = name = None
        try:
            for batch in batches:
                rows = []
                for page_id, url, payload, digest, first in zip(*[c.to_pylist() for c in batch.columns]):
                    if out is None or at > archive_bytes:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{path}/{name}", compression=None)
                    packer = zlib.compressobj(1, wbits=31)
                    member = packer.compress(_record(page_id, url, payload, digest, first, date)) + packer.flush()
                    out.write(member)
                    rows.append((name, at, len(member), url, digest))
                    at += len(member)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()])],
                        names=["archive", "offset", "length", "url", "payload_digest"])
        finally:
            if out is not None:
                out.close()

    columns = ["page_id", "url", "payload", "payload_digest", "first_id"]
    return records.select(*columns).mapInArrow(write, INDEX_SCHEMA)


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` selects.

    Rows are sorted by place, and ranges less than 64 KB apart are read together. Each stored
    payload is checked against its digest. A revisit has no payload of its own, but states the
    length and digest of the one it repeats. ``payloads=False`` leaves the payload column null.
    """
    ship_package(index.sparkSession)

    def read(batches):
        files, path = _filesystem(folder)
        for batch in batches:
            places = list(zip(*[batch.column(k).to_pylist() for k in range(3)]))
            k = 0
            while k < len(places):
                name, start, size = places[k]
                last, end = k + 1, start + size
                while (last < len(places) and places[last][0] == name and 0 <= places[last][1] - end <= _JOIN_GAP
                       and places[last][1] + places[last][2] - start <= _JOIN_BYTES):
                    end = places[last][1] + places[last][2]
                    last += 1
                with files.open_input_file(f"{path}/{name}") as source:
                    held = source.read_at(end - start, start)
                rows = [_parse(zlib.decompress(held[at - start:at - start + n], wbits=31)) for _, at, n in places[k:last]]
                columns = list(zip(*rows))
                if not payloads:
                    columns[6] = [None] * len(rows)
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
                k = last

    placed = index.select("archive", "offset", "length").repartitionByRange("archive", "offset")
    return placed.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD_SCHEMA)
