"""Document fingerprints that keep every shingle hash below a fixed threshold.

A shingle is a window of 16 bytes of the text.  A fixed fraction of all
possible hashes is kept, so a fingerprint grows with its document, fingerprints
of parts can be merged by union, and the share of a small document that a much
larger one contains can be estimated from the fingerprints alone.  A text whose
hashes all lie above the threshold keeps its smallest one, so that only an
empty text has an empty fingerprint.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRACTION = 1 / 32
_WIDTH = 16
_SLICE = 1 << 20
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def sketch(text: str | None, fraction: float = FRACTION) -> np.ndarray:
    """Sorted 32-bit hashes of the shingles below the threshold."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return np.zeros(0, np.uint32)
    data = data.ljust(_WIDTH, b"\0")
    limit, kept, least = np.uint64(int(fraction * 2**32)), [], None
    for at in range(0, len(data) - _WIDTH + 1, _SLICE):
        part = data[at : at + _SLICE + _WIDTH - 1]
        pairs = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        mixed = pairs[:-8] * _A ^ (pairs[8:] * _B >> np.uint64(29))
        hashes = (mixed ^ mixed >> np.uint64(31)) * _B >> np.uint64(32)
        kept.append(hashes[hashes < limit])
        least = hashes.min() if least is None else min(least, hashes.min())
    found = np.concatenate(kept)
    return np.unique(found if len(found) else np.array([least])).astype(np.uint32)


def merge(a: np.ndarray, b: np.ndarray, fraction: float = FRACTION) -> np.ndarray:
    """The fingerprint of two texts taken together (but for shingles across their seam)."""
    both = np.union1d(a, b)
    below = both[both < fraction * 2**32]
    return below if len(below) else both[:1]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of the smaller document that the larger one contains."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def to_text(hashes: np.ndarray) -> str:
    """Eight hexadecimal digits per hash, in ascending order."""
    return hashes.astype(">u4").tobytes().hex()


def with_next_text(docs: DataFrame, rows_per_range: int = 50_000) -> DataFrame:
    """``(doc_id, text)`` dealt into ranges of doc_id, each sorted and followed by the row after it.

    Returns ``_range, _guest, doc_id, text``.  A guest is the first row of the
    next range (of the first range, for the last one), copied so that every
    task sees the successor of its last document.  Each text moves once.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("_key"))
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(docs.count() / rows_per_range))
    ordered = docs.select("_key").repartitionByRange(wanted, "_key").withColumn("_part", F.spark_partition_id())
    starts = sorted(r.start for r in ordered.groupBy("_part").agg(F.min("_key").alias("start")).collect())  # one per range
    cuts = [c for c in starts[1:] if math.isfinite(c)] or [0.0]
    ranged = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_key", outputCol="_range").transform(docs)
    ranged = ranged.withColumn("_range", F.col("_range").cast("int"))
    firsts = [tuple(r) for r in ranged.groupBy("_range").agg(F.min("_key")).orderBy("_range").collect()]
    hosts = [(key, firsts[k - 1][0]) for k, (_, key) in enumerate(firsts)]  # the first range's guest closes the circle
    guests = spark.createDataFrame(hosts, "_key double, _host int")  # one row per range
    own = F.struct(F.col("_range"), F.lit(False).alias("_guest"))
    copy = F.struct(F.col("_host").alias("_range"), F.lit(True).alias("_guest"))
    places = F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, copy))
    dealt = ranged.join(F.broadcast(guests), "_key", "left").select("doc_id", "text", F.explode(places).alias("_at"))
    dealt = dealt.select("_at._range", "_at._guest", "doc_id", "text")
    return dealt.repartition(len(firsts) or 1, "_range").sortWithinPartitions("_range", "_guest", "doc_id", "text")


def fingerprints_with_edits(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both and the next text.

    The edited copy replaces the last half of the code points by the first as
    many of the next document in ascending doc_id; the first follows the last.
    A null text is empty, null ids come first, and rows that share a doc_id
    are ordered by text.  A lone document is its own successor.
    """
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_chars", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [T.StructField(n, T.DoubleType()) for n in ("near_edited", "near_next")]
    )

    def compare(doc_id: object, text: str, following: str, own: np.ndarray, after: np.ndarray) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        changed = own if edited == text else sketch(edited, fraction)
        digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
        return doc_id, len(text), digest, to_text(own), to_text(changed), containment(own, changed), containment(own, after)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row whose successor has not come yet
        for batch in batches:
            out = []
            for place, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0] != place:
                    held = None
                if guest and held is None:
                    continue  # a further copy: the range is complete
                hashes = sketch(text, fraction)
                if held:
                    out.append(compare(*held[1:3], text, held[3], hashes))
                held = None if guest else (place, doc_id, text, hashes)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return with_next_text(docs).mapInArrow(run, schema)
