"""Packages: an exact round trip, and directories in their 64-bit form."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import archives
from ledgerline.llm.words import tasks_for


def test_pages_come_back_whole(spark, tmp_path):
    html = [None, "", "<p>É</p>", "same", "same", "<b>\r\n\r\n</b>" * 5000, "same", None]
    pages = spark.createDataFrame([(i, f"http://x/{i} ü\n" if i else None, h, "x") for i, h in enumerate(html)] + [(None, "u", "alone", "x")],
                                  "page_id long, url string, html string, first string")
    folder = str(tmp_path / "out")
    got = {r.page_id: r for r in archives.read_packages(archives.write_packages(pages.repartition(3), folder)).collect()}
    assert len(got) == len(html) + 1
    for i, h in enumerate(html):
        body = (h or "").encode()
        last = max(j for j, o in enumerate(html) if (o or "").encode() == body)
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert r.payload == (bytearray(body) if i == last else None)
    assert archives.read_packages(archives.write_packages(pages.limit(0), folder)).count() == 0


def test_records_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "RANGE", 1000)
    pages = spark.range(200).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 500) AS html").coalesce(1)
    rows = archives.read_packages(archives.write_packages(pages, str(tmp_path / "out")))
    assert rows.count() == 200
    assert rows.select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism
    assert tasks_for(spark, 10 << 30) == 160


def test_wide_directories_are_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for i in range(66000):  # more members than the short form can count
            z.writestr(f"m{i}", b"x" * (i % 3))
        z.writestr("packed", b"y" * 99, zipfile.ZIP_DEFLATED)
        with z.open("wide", "w", force_zip64=True) as f:
            f.write(b"hello")
    data = out.getvalue()
    got = archives.members(pa.BufferReader(data), len(data))
    assert len(got) == 66001 and "packed" not in got
    start, size = got["wide"]
    assert data[start:start + size] == b"hello" and got["m65999"][1] == 65999 % 3
