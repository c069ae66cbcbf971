"""WARC archives of web pages with a two-level capture index.

Archives hold one gzip member per record, so that a record can be read by its byte range. The
index is sorted by reversed host and cut into compressed blocks; a sparse directory keeps the
first key of every block. A lookup searches the directory, then reads one block, then one record.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from base64 import b32encode
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.common import materialise, text_slices, utf8_column

ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 1000
DIRECTORY = ".blocks.gz"  # ending of the file that lists an index file's blocks
CAPTURE = "page_id long, url string, key string, file string, offset long, length long"
PREFIX = "urn:page:"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def sort_key(url: str | None) -> str:
    """A URL with its host reversed and without scheme, port, www and fragment: com,example)/a?b."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return f"){url}"
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    named = "".join(f"{k}: {str(v).translate({10: None, 13: None})}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{named}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names its response."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{PREFIX}{page_id}>",
        "WARC-Date": date, "WARC-Target-URI": url or "", "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "Payload-Bytes": len(payload), "Content-Type": "application/http; msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        return _record(fields, head + payload)
    fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{PREFIX}{refers_to}>"}
    return _record(fields, head)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields of a compressed record and its payload, the part after the HTTP header."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, date: str, min_payload: int = 0) -> DataFrame:
    """Write `pages(page_id, url, html)` as WARC archives under `folder`; return their captures.

    Of pages with equal payloads of at least `min_payload` bytes, the one with the largest id is
    a response and the others revisit it. A null html is an empty payload; a null page_id never
    becomes a revisit's target unless all ids of the group are null. Every task writes files of
    its own names, so a repeated task leaves unused files but never a damaged archive: only
    files named by the returned captures count.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    ids = pages.select(F.col("page_id").cast("long"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size")).where(F.col("size") >= min_payload)
    last = ids.groupBy("digest").agg(F.max("page_id").alias("target"), F.min("page_id").alias("least")).where("least < target")
    revisits = (
        ids.where("page_id is not null").join(materialise(last.select("digest", "target"), "warc-groups"), "digest")
        .where("page_id < target").select("page_id", "digest", "target").distinct()
    )
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha1(html).alias("digest")).join(
        materialise(revisits, "warc-revisits"), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            for part in text_slices(batch, "html"):
                rows = []
                ids, urls, targets = (part.column(c).to_pylist() for c in ("page_id", "url", "target"))
                for page_id, url, payload, target in zip(ids, urls, utf8_column(part.column("html")), targets, strict=True):
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                        info = _record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                        out.write(info)
                        offset = len(info)
                    member = page_record(page_id, url, payload, target, date)
                    out.write(member)
                    rows.append({"page_id": page_id, "url": url, "key": sort_key(url), "file": name, "offset": offset, "length": len(member)})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(rows, _schema(CAPTURE))
        if out is not None:
            out.close()

    return materialise(rows.select("page_id", "url", "html", "target").mapInArrow(write, CAPTURE), "warc-captures")


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in ddl.split(", "))])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures as sorted, compressed blocks; return the first key of every index file.

    Beside each index file lies its block directory: the first key of each of its blocks with their
    byte ranges. Captures with equal keys are ordered by page_id and may span files.
    """
    schema = "first string, first_id long, file string"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, blocks, held, offset, out = f"{uuid.uuid4().hex}.cdx.gz", [], [], 0, None

        def flush() -> None:
            nonlocal offset, out
            if out is None:
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            block = gzip.compress("\n".join(json.dumps(row) for row in held).encode(), 6, mtime=0)
            out.write(block)
            blocks.append((held[0][:2], offset, len(block)))
            offset += len(block)
            held.clear()

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "id", "file", "offset", "length")), strict=True):
                held.append(row)
                if len(held) == BLOCK_CAPTURES:
                    flush()
        if held:
            flush()
        if out is not None:
            out.close()
            with store.open_output_stream(f"{path}/{name}{DIRECTORY}", compression=None) as listed:
                listed.write(gzip.compress(json.dumps(blocks).encode(), 6, mtime=0))
            (first, first_id), *_ = blocks[0]
            yield pa.RecordBatch.from_pylist([{"first": first, "first_id": first_id, "file": name}], _schema(schema))

    keyed = captures.select("key", F.coalesce("page_id", F.lit(-(1 << 63))).alias("id"), "file", "offset", "length")
    return materialise(keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id", "file", "offset").mapInArrow(write, schema), "warc-directory")


def find_captures(wanted: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Look up `wanted(page_id, url)` in the index: (page_id, file, offset, length) per capture found.

    The list of index files and their first keys goes to every task: it has one entry per
    partition of the index, whatever the number of captures. A task opens only the directories
    and blocks that its own keys fall into.
    """
    files = sorted(((r.first, r.first_id), r.file) for r in directory.select("first", "first_id", "file").collect())
    tops = wanted.sparkSession.sparkContext.broadcast(files)

    # A lookup belongs to the index file whose first key is the last one not above its own.
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [key for key, _ in tops.value]
        for batch in batches:
            ids, keys = batch.column("page_id").to_pylist(), [sort_key(url) for url in batch.column("url").to_pylist()]
            at = [bisect_right(firsts, (k, i if i is not None else -(1 << 63))) - 1 for k, i in zip(keys, ids, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array(keys, pa.string()), pa.array([tops.value[max(0, a)][1] for a in at], pa.string())], ["page_id", "key", "index_file"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        opened, blocks, starts, loaded, rows = None, [], [], None, []
        for batch in batches:
            out = []
            for page_id, key, name in zip(*(batch.column(c).to_pylist() for c in ("page_id", "key", "index_file")), strict=True):
                if name != opened:
                    with store.open_input_file(f"{path}/{name}{DIRECTORY}") as listed:
                        opened, loaded, blocks = name, None, json.loads(gzip.decompress(listed.read()))
                    starts = [tuple(b[0]) for b in blocks]
                probe = (key, page_id if page_id is not None else -(1 << 63))
                at = max(0, bisect_right(starts, probe) - 1)
                while at > 0 and starts[at] == probe:  # equal keys may begin in the block before
                    at -= 1
                found = True
                while found and at < len(blocks):
                    if loaded != at:
                        _, offset, length = blocks[at]
                        with store.open_input_file(f"{path}/{name}") as source:
                            rows = [json.loads(line) for line in gzip.decompress(source.read_at(length, offset)).splitlines()]
                        loaded = at
                    lo = bisect_right(rows, list(probe), key=lambda r: r[:2])
                    first = lo
                    while first > 0 and tuple(rows[first - 1][:2]) == probe:
                        first -= 1
                    out += [{"page_id": page_id, "file": r[2], "offset": r[3], "length": r[4]} for r in rows[first:lo]]
                    at += 1
                    found = lo == len(rows) and at < len(blocks) and starts[at] <= probe
            yield pa.RecordBatch.from_pylist(out, _schema("page_id long, file string, offset long, length long"))

    if not files:
        return wanted.sparkSession.createDataFrame([], "page_id long, file string, offset long, length long")
    placed = wanted.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(place, "page_id long, key string, index_file string")
    # Repeats go after URLs are brought to one form. Ranges of keys split a file that most lookups fall into.
    keys = placed.distinct().repartitionByRange("index_file", "key", "page_id").sortWithinPartitions("index_file", "key", "page_id")
    return keys.mapInArrow(search, "page_id long, file string, offset long, length long")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read `captures(file, offset, length)` by byte range and parse them.

    Returns page_id, url, record_type, payload_digest, payload_bytes, refers_to and payload (null
    for revisits). A response whose payload does not have its digest fails the job.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def number(uri: str | None) -> int | None:
        text = (uri or "").strip("<>").removeprefix(PREFIX)
        return int(text) if text.lstrip("-").isdigit() else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        opened, source = None, io.BytesIO()
        for batch in batches:
            out, held = [], 0
            for name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                if name != opened:
                    source.close()
                    opened, source = name, store.open_input_file(f"{path}/{name}")
                fields, payload = parse_record(source.read_at(length, offset))
                digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
                if response and b32encode(sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record in {name} at {offset}")
                out.append({
                    "page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                    "payload_digest": digest, "payload_bytes": int(fields["Payload-Bytes"]), "refers_to": number(fields.get("WARC-Refers-To")),
                    "payload": payload if response else None})
                held += len(payload)
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, held = [], 0
            yield pa.RecordBatch.from_pylist(out, schema)
        source.close()

    return captures.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")
