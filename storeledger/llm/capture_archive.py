"""Web captures in WARC files, with a two-level index by URL for range reads.

Each page is a gzip member of its own in an archive file, so a record can be read alone.
Pages with equal payloads are stored once: the one with the largest id is the response, the
others are revisit records that refer to it.  Index entries, sorted by URL key (the host's
parts in reverse, then the path), lie in compressed blocks; a small directory holds the
first and last key of each block.  A lookup picks blocks by the directory, finds its key in
the block by bisection, and reads only that record's range.

A null payload counts as empty.  Rows that repeat both id and payload are all responses.
Rows without an id have no name to refer to, so they are responses if no twin has one.
Missing URLs sort first.  Files go to a new folder below the shared folder; those of tasks
that failed half-way are in no index and do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.session import store_path

#: Payloads of so many bytes or more are stored once.
LEAST_REVISIT = 0
BLOCK_ENTRIES = 2048
#: The part of the block directory that travels to the tasks at a time.
DIRECTORY_BYTES = 32 << 20
_GZIP = 16 + zlib.MAX_WBITS
_ENTRY = "url_key string, page_id long, file string, start long, length long"
_CAPTURE = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
)


@dataclass
class CaptureArchive:
    """``directory``: first_key, last_key, file, start and length of every index block."""

    folder: str
    directory: DataFrame


def url_key(url: str | None) -> str:
    """``http://blog.example.org/a?b`` as ``org,example,blog)/a?b``."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def _packed(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, _GZIP)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, now: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = "response" if refers_to is None else "revisit"
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {now}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda x: f"%{ord(x[0]):02X}", url))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is None:
        block += payload
    else:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return _packed("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n")


def _parsed(record: bytes) -> tuple:
    """A row of _CAPTURE; a response's payload is checked against its digest."""
    head, _, rest = zlib.decompress(record, _GZIP).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")

    def number(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    text = payload.decode() if response else None
    url = fields.get("WARC-Target-URI")
    return number("WARC-Record-ID"), url, size, digest, fields["WARC-Type"], number("WARC-Refers-To"), text


def _as_batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names)


def _ranges(entries: list[tuple[str, int, int]]) -> Iterator[bytes]:
    """The bytes at each (file, start, length), opening a file once for neighbours."""
    for name, group in groupby(entries, key=lambda x: x[0]):
        system, path = fs.FileSystem.from_uri(name)
        with system.open_input_file(path) as file:
            for _, start, length in group:
                yield file.read_at(length, start)


_TEXT, _LONG = pa.string(), pa.int64()


def _whole_address(spark: SparkSession, folder: str) -> str:
    """A folder with the scheme and host of the file system in which Spark finds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = system.makeQualified(path).toString()
    return found.replace("file:/", "file:///", 1) if not found.startswith("file://") else found


def write_archive(pages: DataFrame, least_revisit: int = LEAST_REVISIT) -> CaptureArchive:
    """Write ``pages`` (page_id, url, html) and their index; returns once all is stored."""
    folder = _whole_address(pages.sparkSession, store_path(pages.sparkSession, f"captures-{uuid.uuid4().hex}"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def opened(kind: str):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"{kind}-{uuid.uuid4().hex}.gz"
        return system.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = name = None
        start = 0
        for batch in batches:
            if file is None:
                file, name = opened("pages.warc")
            rows = []
            for page_id, url, html, original in zip(*batch.columns, strict=True):
                url, page_id = url.as_py(), page_id.as_py()
                data = _record(page_id, url, (html.as_py() or "").encode(), original.as_py(), now)
                file.write(data)
                rows.append((url_key(url), page_id, name, start, len(data)))
                start += len(data)
            yield _as_batch(rows, ["url_key", "page_id", "file", "start", "length"], [_TEXT, _LONG, _TEXT, _LONG, _LONG])
        if file is not None:
            file.close()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = name = None
        start = 0
        for batch in batches:
            if file is None:
                file, name = opened("index")
            rows = []
            entries = list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            for at in range(0, len(entries), BLOCK_ENTRIES):
                block = entries[at : at + BLOCK_ENTRIES]
                sink = pa.BufferOutputStream()
                table = _as_batch(block, batch.schema.names, [_TEXT, _LONG, _TEXT, _LONG, _LONG])
                with pa.ipc.new_stream(sink, table.schema) as stream:
                    stream.write_batch(table)
                data = _packed(sink.getvalue())
                file.write(data)
                rows.append((block[0][0], block[-1][0], name, start, len(data)))
                start += len(data)
            yield _as_batch(rows, ["first_key", "last_key", "file", "start", "length"], [_TEXT, _TEXT, _TEXT, _LONG, _LONG])
        if file is not None:
            file.close()

    rows = pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"),
    )
    twins = (
        rows.where(F.octet_length("html") >= least_revisit)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    original = F.when(F.col("page_id").eqNullSafe(F.col("original")), None).otherwise(F.col("original"))
    written = rows.join(twins, "digest", "left").select("page_id", "url", "html", original.alias("original"))
    entries = written.mapInArrow(store, _ENTRY).checkpoint()
    order = ["url_key", "page_id"]
    blocks = entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        index, "first_key string, last_key string, file string, start long, length long"
    )
    return CaptureArchive(folder, blocks.checkpoint())


def _block(file: str, start: int, length: int) -> pa.RecordBatch:
    """The entries of one index block."""
    with pa.ipc.open_stream(zlib.decompress(next(_ranges([(file, start, length)])), _GZIP)) as stream:
        return stream.read_next_batch()


def _all_entries(blocks: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in zip(*(batch.column(x).to_pylist() for x in ("file", "start", "length")), strict=True):
                yield _block(*place)

    return blocks.mapInArrow(read, _ENTRY)


def _wanted_blocks(keys: DataFrame, directory: DataFrame) -> DataFrame:
    """Each key with the index blocks whose range holds it, found by bisecting the directory.

    The directory travels to the tasks; one that is larger than DIRECTORY_BYTES travels in parts.
    """
    size = F.octet_length("first_key") + F.octet_length("last_key") + F.octet_length("file") + 16
    parts = (directory.agg(F.sum(size)).first()[0] or 0) // DIRECTORY_BYTES + 1

    def found_in(number: int) -> DataFrame:
        part = directory.where(F.pmod(F.xxhash64("file", "start"), F.lit(parts)) == number)
        shared = keys.sparkSession.sparkContext.broadcast(part.orderBy("first_key", "last_key").toArrow().to_pydict())

        def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = shared.value
            for batch in batches:
                rows = []
                for key in batch.column(0).to_pylist():
                    # Neighbours may share a key, so both ends of the ranges are in order.
                    for i in range(bisect_left(blocks["last_key"], key), bisect_right(blocks["first_key"], key)):
                        rows.append((key, blocks["file"][i], blocks["start"][i], blocks["length"][i]))
                yield _as_batch(rows, ["wanted", "file", "start", "length"], [_TEXT, _TEXT, _LONG, _LONG])

        return keys.mapInArrow(locate, "wanted string, file string, start long, length long")

    return reduce(DataFrame.unionAll, map(found_in, range(parts)))


def _wanted_entries(wanted: DataFrame) -> DataFrame:
    """The entries with the wanted keys, found by bisecting each key's blocks.

    Rows come sorted by block, so a task reads each of its blocks once; a block that very many
    keys fall into is read by several tasks.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, block, keys = None, None, []
        for batch in batches:
            rows = zip(*(batch.column(x).to_pylist() for x in ("file", "start", "length", "wanted")), strict=True)
            for at, group in groupby(rows, key=lambda row: row[:3]):
                if at != place:
                    place, block = at, _block(*at)
                    keys = block.column("url_key").to_pylist()
                found = [i for *_, key in group for i in range(bisect_left(keys, key), bisect_right(keys, key))]
                yield block.take(pa.array(found, _LONG))

    order = ["file", "start", "wanted"]
    return wanted.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(search, _ENTRY)


def _captures(entries: DataFrame) -> DataFrame:
    """The records of some entries, read in archive order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [_LONG, _TEXT, _LONG, _TEXT, _TEXT, _LONG, _TEXT]
        for batch in batches:
            places = list(zip(*(batch.column(x).to_pylist() for x in ("file", "start", "length")), strict=True))
            for at in range(0, len(places), 256):
                rows = [_parsed(data) for data in _ranges(places[at : at + 256])]
                yield _as_batch(rows, [x.split()[0] for x in _CAPTURE.split(", ")], kinds)

    in_order = entries.repartitionByRange("file", "start").sortWithinPartitions("file", "start")
    return in_order.mapInArrow(read, _CAPTURE)


def read_archive(archive: CaptureArchive) -> DataFrame:
    """Every capture of the archive."""
    return _captures(_all_entries(archive.directory))


def find_captures(archive: CaptureArchive, urls: DataFrame) -> DataFrame:
    """The captures of the URLs in ``urls.url``, each once; only blocks and records asked for are read.

    URLs that the archive does not have give no row.  A missing URL asks for the captures
    without one.
    """

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(map(url_key, batch.column(0).to_pylist()), _TEXT)
            yield pa.RecordBatch.from_arrays([keys], names=["key"])

    keys = urls.select("url").mapInArrow(keys_of, "key string").distinct()
    return _captures(_wanted_entries(_wanted_blocks(keys, archive.directory)))
