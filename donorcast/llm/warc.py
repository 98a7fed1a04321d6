"""WARC archives: writing, normalising and reading them with Spark's own readers and writers.

``write_archives`` writes records as whole-file gzip streams, which many
crawlers produce and which cannot be entered in the middle.  ``normalise``
inflates each stream once, rewrites every record as a gzip member of its own and
writes an index of members beside the archives.  ``read_records`` reads all of
them, ``fetch_records`` only the places of the index that it is given.  Files go
through Spark's data sources only, so any store that Spark reaches will do and a
lost task is simply repeated.

A normalised archive ends in one zero byte (the writer's line end), which gzip
readers skip as padding.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorcast.sources.storage import checkpoint_root

BROADCAST_ROWS = 200_000  # digests of about 100 bytes each
_BREAK = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_HEADERS = {"page_id": b"warc-page-id", "type": b"warc-type", "refers_to": b"warc-refers-to-page-id", "digest": b"warc-payload-digest", "length": b"warc-payload-length"}


def _with_original(rows: DataFrame, shared: DataFrame, least_bytes: int, broadcast_rows: int) -> DataFrame:
    """Add ``original`` of the few digests in ``shared`` to the rows; only rows with such a digest may move.

    Too many digests to broadcast become a bitmap of hashes with 32 bits for
    each, 64 MB at most.  Rows outside it stay where they are.
    """
    n = shared.count()
    if n <= broadcast_rows:
        return rows.join(F.broadcast(shared), "digest", "left")
    slot = F.pmod(F.xxhash64("digest"), F.lit(min(32 * n, 1 << 29)))
    bits = shared.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    at = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1, F.lit(False)) & (F.col("size") >= least_bytes)
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket", "left").withColumn("_hit", hit)
    marked = marked.select(*rows.columns, "_hit")
    alone = marked.where("NOT _hit").withColumn("original", F.lit(None).cast(shared.schema["original"].dataType))
    return alone.unionByName(marked.where("_hit").join(shared, "digest", "left")).drop("_hit")


def page_records(pages: DataFrame, least_bytes: int = 1000, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One WARC record, as bytes without the closing blank lines, per row ``(page_id, url, html)``.

    Among records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id is a response and the others revisit it without a
    payload; rows that repeat that page_id are responses too.  A null page_id
    never names a response unless all equal payloads lack one.  A null html is
    an empty payload.  Payloads stay where they are; only if more than
    ``broadcast_rows`` of them occur repeatedly, their copies are shuffled.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha1("payload")})
    shared = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    rows = _with_original(rows, shared.where("n > 1").drop("n").checkpoint(), least_bytes, broadcast_rows)
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    content = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    kept = F.when(revisit, 0).otherwise(F.col("size"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), kept.cast("string"), F.lit("\r\n\r\n"))
    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), name(F.col("page_id")),
        F.lit(">\r\nWARC-Page-ID: "), name(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(name(F.col("url")), r"\s", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To-Page-ID: "), F.col("original").cast("string"),
                                 F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + kept).cast("string"), F.lit("\r\n\r\n"), http,
    )
    return rows.select(F.concat(F.encode(head, "UTF-8"), content).alias("record"))


def _raw(column: str) -> Column:
    """Bytes as the string that the text writer takes as they are."""
    return F.col(column).cast("string")


def write_archives(records: DataFrame, path: str) -> None:
    """Write each partition's records as one gzip stream."""
    records.select(_raw("record")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _header(record: bytes, name: bytes) -> bytes | None:
    """A header's value, from a record that may still be incomplete."""
    for line in record.partition(_BREAK)[0].split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name:
            return value.strip()
    return None


def _whole_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Records with their closing blank lines, from the pieces between blank lines."""
    stream, size = bytearray(), 0  # size: of the record at the start, once its headers are there
    for piece in pieces:
        stream += piece + _BREAK
        while True:
            if not size:
                end = stream.find(_BREAK)
                if end <= 0:
                    break
                size = end + int(_header(bytes(stream[:end]), b"content-length") or 0) + 2 * len(_BREAK)
            if len(stream) < size:
                break
            yield bytes(stream[:size])
            del stream[:size]
            size = 0
    if stream.strip(b"\r\n"):
        raise ValueError("an archive ends within a record")


def normalise(spark: SparkSession, source: str, target: str, archive_bytes: int = 8_000_000) -> None:
    """Rewrite whole-file gzip archives under ``source`` with one gzip member per record.

    Writes ``target/archives`` (folders ``archive=<id>`` of one file each, about
    ``archive_bytes`` long) and ``target/index`` with archive, offset and length of
    every member.  Each stream is inflated once, record by record.
    """
    checkpoint_root(spark)
    pieces = spark.read.option("lineSep", "\r\n\r\n").text(source)
    pieces = pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def archive(name: str, number: int, members: list[bytes]) -> pa.RecordBatch:
            lengths = [len(m) for m in members]
            key = "warc-" + hashlib.sha1(f"{name}:{number}".encode()).hexdigest()
            return pa.RecordBatch.from_pydict({"archive": [key], "content": [b"".join(members)], "lengths": [lengths]}, schema=arrow)

        def by_file() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                for file, piece in zip(batch.column(0), batch.column(1)):
                    yield file.as_py(), piece.as_py()

        rows = by_file()
        upcoming = next(rows, None)
        while upcoming:
            name = upcoming[0]

            def of_file() -> Iterator[bytes]:
                nonlocal upcoming
                while upcoming and upcoming[0] == name:
                    yield upcoming[1]
                    upcoming = next(rows, None)

            members, size, number = [], 0, 0
            for record in _whole_records(of_file()):
                packer = zlib.compressobj(wbits=_GZIP)
                members.append(packer.compress(record) + packer.flush())
                size += len(members[-1])
                if size >= archive_bytes:
                    yield archive(name, number, members)
                    members, size, number = [], 0, number + 1
            if members:
                yield archive(name, number, members)

    arrow = pa.schema({"archive": pa.string(), "content": pa.binary(), "lengths": pa.list_(pa.int64())})
    made = pieces.mapInArrow(rewrite, "archive string, content binary, lengths array<bigint>")
    made = made.checkpoint()  # it feeds both the archives and the index
    made.select("archive", _raw("content")).write.partitionBy("archive").option("lineSep", "\0").text(f"{target}/archives")
    index = made.select("archive", F.posexplode("lengths").alias("at", "length"))
    before = F.sum("length").over(Window.partitionBy("archive").orderBy("at")) - F.col("length")
    index.withColumn("offset", before).select("archive", "offset", "length").write.parquet(f"{target}/index")


def _parse(record: bytes, with_payload: bool) -> tuple:
    head, _, block = record[: -len(_BREAK)].partition(_BREAK)
    values = {k: (_header(head, name) or b"").decode() for k, name in _HEADERS.items()}
    payload = block.partition(_BREAK)[2]
    if values["type"] == "response":
        known = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        known = int(values["length"]), values["digest"].removeprefix("sha1:")
    return (values["page_id"] or None, values["type"], values["refers_to"] or None, *known, *([payload] * with_payload))


def _members(data: pa.Buffer) -> Iterator[bytes]:
    """The inflated members of an archive, one after the other."""
    at, step = 0, 1 << 16
    while at < len(data) and data[at]:  # a zero byte is padding
        member, parts = zlib.decompressobj(_GZIP), []
        while not member.eof:
            if at >= len(data):
                raise ValueError("an archive ends within a member")
            given = data[at : at + step]
            parts.append(member.decompress(given))
            at += len(given) - len(member.unused_data)
        yield b"".join(parts)


def _parsed(archives: DataFrame, with_payload: bool) -> DataFrame:
    """Records of ``(content)``, or of ``(content, members)`` with the places to read."""
    fields = "page_id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()][: 5 + with_payload]
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    schema = pa.schema(list(zip(names, kinds)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column(0)[row].as_buffer()
                if batch.num_columns == 1:
                    records = _members(data)
                else:
                    places = batch.column(1)[row].as_py()
                    records = (zlib.decompress(data[p["offset"] : p["offset"] + p["length"]], wbits=_GZIP) for p in places)
                found = [_parse(record, with_payload) for record in records]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    records = archives.mapInArrow(read, fields + ", payload binary" * with_payload)
    return records.withColumns({c: F.col(c).cast("bigint") for c in ("page_id", "refers_to")})


def read_records(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Read every record of the normalised archives under ``path``.

    Returns page_id, record_type, refers_to, payload_bytes and payload_digest
    (bare hexadecimal SHA-1) and, if asked for, the payload.  Length and digest
    are taken from the payload itself; a revisit, which has none, states those
    of the record that it refers to.
    """
    return _parsed(spark.read.format("binaryFile").load(f"{path}/archives").select("content"), with_payload)


def fetch_records(spark: SparkSession, path: str, places: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read only the records at ``places``, rows of the index: archive, offset and length."""
    members = places.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("members"))
    files = spark.read.format("binaryFile").load(f"{path}/archives").select("archive", "content")
    return _parsed(files.join(members, "archive").select("content", "members"), with_payload)
