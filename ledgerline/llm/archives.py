"""WARC records in ZIP packages: written by many tasks, read back by byte range.

A package is a ZIP file whose members are stored, not compressed:
``archive/data.warc.gz`` with one gzip member for each record, and
``indexes/index.cdxj`` with a line for each record. A reader finds the members
in the central directory (or its ZIP64 form), reads the index, and fetches
records in ranges of the package itself; nothing is unpacked to disk.

A page whose payload equals another's is a revisit that holds headers only and
names the page that has the payload. Packages go to shared storage that
``pyarrow.fs`` can open, under names of their own for each attempt of a task;
only those of finished tasks are listed.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import read, tasks_for
from ledgerline.session import materialize, scratch_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Bytes of neighbouring records that are read at a time.
RANGE = 4 << 20


def _line(value: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value or "")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record; a revisit when ``first`` names another page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda p: f"<urn:page:{'' if p is None else p}>"
    revisit = first is not None and first != page
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page)}",
             f"WARC-Target-URI: {_line(url)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if revisit:
        lines += [f"WARC-Refers-To: {name(first)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write all ``pages`` (``page_id``, ``url``, ``html``) and list the packages (``path``, ``size``).

    Of equal payloads of at least ``least_bytes`` bytes, the page with the largest id is the response.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select(F.col("page_id").cast("long"), "url", body.alias("body"), F.sha1(body).alias("sha1"))
    firsts = keyed.filter(F.octet_length("body") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.wacz"
        index, at = [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                while batch is not None:
                    for row in zip(*batch.columns):
                        page, url, payload, first = (v.as_py() for v in row)
                        packed = gzip.compress(record(page, url, payload, first, date), 5, mtime=0)
                        data.write(packed)
                        index.append(f"{_line(url)} {re.sub('[^0-9]', '', date)} " + json.dumps({"offset": at, "length": len(packed)}))
                        at += len(packed)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        size = store.get_file_info(f"{root}/{name}").size
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    rows = keyed.join(firsts, "sha1", "left").select("page_id", "url", "body", "first")
    return materialize(rows.mapInArrow(run, "path string, size long"), "packages")


def members(file: pa.NativeFile, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file begin and how long they are."""
    def part(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_at = max(0, size - 65557)
    tail = part(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        where = struct.unpack("<Q", part(tail_at + end - 12, 8))[0]
        count, length, start = struct.unpack("<QQQ", part(where, 56)[32:56])
    directory, at, found = part(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, plain, name_size, extra_size, note_size = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            skip = sum(struct.unpack("<HH", part(header + 26, 4)))
            found[name] = (header + 30 + skip, packed)
        at += 46 + name_size + extra_size + note_size
    return found


def record_ranges(packages: DataFrame) -> DataFrame:
    """Ranges of neighbouring records (``path``, ``start``, ``lengths``) from the indexes of all packages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(*[c.to_pylist() for c in batch.columns]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    found = members(file, size)
                    file.seek(found[INDEX][0])
                    lines = file.read(found[INDEX][1]).decode().split("\n")
                ranges: list[tuple[int, list[int]]] = []
                for entry in (json.loads(x[x.index("{"):]) for x in lines if x):
                    if not ranges or sum(ranges[-1][1]) >= RANGE:
                        ranges.append((found[DATA][0] + entry["offset"], []))
                    ranges[-1][1].append(entry["length"])
                yield pa.RecordBatch.from_pydict({"path": pa.array([path] * len(ranges)), "start": pa.array([r[0] for r in ranges], pa.int64()),
                                                  "lengths": pa.array([r[1] for r in ranges], pa.list_(pa.int32()))})
    return packages.mapInArrow(run, "path string, start long, lengths array<int>")


def parse(data: bytes) -> dict:
    """What one record says about its page."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(i) if (i := fields.get(name, "")[len("<urn:page:"):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def read_packages(packages: DataFrame) -> DataFrame:
    """One row for each record of all ``packages`` (``path``, ``size``)."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*[c.to_pylist() for c in batch.columns]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    file.seek(start)
                    yield pa.RecordBatch.from_pylist([parse(gzip.decompress(file.read(n))) for n in lengths], schema)

    ranges = materialize(record_ranges(packages), "ranges")
    size = packages.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return ranges.repartition(tasks_for(packages.sparkSession, size)).mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """All pages written to packages and read back."""
    packages = write_packages(read(spark, location, "pages"), scratch_path(spark, "wacz"))
    return read_packages(packages).drop("url", "payload")
