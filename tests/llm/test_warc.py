"""Archives: exact round trips, revisits and the index."""

import gzip
import hashlib
import zlib

import pytest

from donorcast.llm import warc

LONG = "<p>same page</p>" * 100
ROWS = [  # invented pages
    (1, "http://a/1", "short"),
    (2, "http://a/2", LONG),
    (3, "http://a/3", LONG),
    (4, None, None),
    (5, "http://a/ x\r\ny", "ends with breaks\r\n\r\n\r\n"),
    (6, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 7\r\n\r\n é€😀 \r\n"),
    (7, "u", "short"),
    (8, "u", "x" * 200_000),
]


@pytest.fixture(scope="module", params=[0, 1000])  # copies moved to their digest, or digests sent to the pages
def archives(request, spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("warc"))
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string").repartition(2)
    warc.write_archives(warc.page_records(pages, broadcast_rows=request.param), f"{base}/streams")
    warc.normalise(spark, f"{base}/streams", f"{base}/out", archive_bytes=2000)
    return f"{base}/out"


def test_every_payload_comes_back(spark, archives):
    found = {r.page_id: r for r in warc.read_records(spark, archives, with_payload=True).collect()}
    assert sorted(found) == [r[0] for r in ROWS]
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id == 2
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert bytes(row.payload) == (b"" if revisit else payload)


def test_index_names_every_member(spark, archives):
    index = spark.read.parquet(f"{archives}/index")
    files = {r.archive: bytes(r.content) for r in spark.read.format("binaryFile").load(f"{archives}/archives").collect()}
    places = index.collect()
    assert len(places) == len(ROWS)
    for p in places:
        record = zlib.decompress(files[p.archive][p.offset : p.offset + p.length], wbits=31)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
    assert sum(gzip.decompress(f).count(b"WARC-Record-ID") for f in files.values()) == len(ROWS)
    one = index.orderBy("archive", "offset").limit(1)
    assert warc.fetch_records(spark, archives, one).count() == 1


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.page_records(pages), f"{tmp_path}/streams")
    warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/index").count() == 0


def test_only_repeated_payloads_move(spark):
    pages = spark.range(3000).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id % 2900 AS string), 1000) AS html")
    found = {}
    for limit in (0, 1000):
        records = warc.page_records(pages, broadcast_rows=limit)
        found[limit] = sorted(bytes(r.record) for r in records.collect())
    assert found[0] == found[1000]
    assert sum(b"WARC-Type: revisit" in r for r in found[0]) == 100
