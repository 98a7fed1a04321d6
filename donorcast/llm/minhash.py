"""Near-duplicate documents by min-max hashing.

Every permutation of the shingle hashes contributes two signature values, the
smallest and the largest, so a signature costs half as many permutations as
with minima alone.  Runs of signature values form bands.  Documents that agree
on a band are candidates; the number of bands follows from the similarity, so
that a pair at the threshold is missed with a chance of one in a million.

Candidates are joined into families, and within a family the full shingle sets
are compared exactly, in blocks.  Documents with equal sets are one node
throughout, however many copies there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from donorcast.llm.groups import block_pairs, connected_components, joining_links
from donorcast.llm.shingles import shingle_set
from donorcast.sources.storage import checkpoint_root

BAND_VALUES = 6
MISSED = 1e-6
_SLICE = 2048


def band_count(percent: int) -> int:
    """Bands needed to find a pair at the threshold but for a chance of ``MISSED``."""
    agree = (percent / 100) ** BAND_VALUES
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of the min-max signature."""
    permutations = bands * BAND_VALUES // 2
    draw = np.random.default_rng(20_240_501)
    odd = draw.integers(0, 2**31, permutations, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flip = draw.integers(0, 2**32, permutations, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least, most = np.full(permutations, 2**32 - 1, np.uint32), np.zeros(permutations, np.uint32)
    for at in range(0, len(values), _SLICE):
        mixed = (values[at : at + _SLICE, None] ^ flip) * odd
        np.minimum(least, mixed.min(axis=0), out=least)
        np.maximum(most, mixed.max(axis=0), out=most)
    signature = np.stack([least, most], axis=1).reshape(bands, BAND_VALUES)
    return np.array([xxh3_64_intdigest(row.tobytes(), seed=k) for k, row in enumerate(signature)], np.uint64).view(np.int64)


def set_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The matrix of pairs whose intersection is at least ``percent`` % of their union."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1  # other shingles cannot meet
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.float32)  # exact below 2^24
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for at in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[low:high], column[low:high] - at] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block_rows: int = 512) -> DataFrame:
    """Group documents ``(doc_id, text)`` whose sets of word shingles are alike.

    Two documents are linked if their sets share at least ``percent`` % of
    their union.  Returns per input row: doc_id, n_shingles (the set's size),
    component_id (the smallest doc_id reachable through links, itself included)
    and kept (whether that is the row's own).  A text without words, or null,
    has an empty set and no links.  Rows that repeat a doc_id are one document:
    what one of them is linked with, all are.  A row with a null doc_id stands
    alone and is kept.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bands, kind = band_count(percent), docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("n_shingles", T.LongType()), T.StructField("same", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words)
                rows.append((len(found), xxh3_128_digest(found.tobytes()), band_keys(found, bands)) if len(found) else (0, None, None))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(arrow)[1:])] if rows else [pa.array([], f.type) for f in list(arrow)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    texts = docs.select("doc_id", "text")
    described = texts.mapInArrow(describe, schema).checkpoint()
    sets = described.where("same IS NOT NULL AND doc_id IS NOT NULL")
    # One document stands for all with the same set.
    nodes = sets.groupBy("same").agg(F.min("doc_id").alias("node"))
    repeated = sets.join(nodes, "same").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    members = sets.join(nodes.withColumnRenamed("node", "doc_id"), ["same", "doc_id"], "leftsemi").select("doc_id", F.explode("bands").alias("band")).distinct()
    buckets = members.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = members.join(buckets, "band").select(F.col("doc_id").alias("a"), "b")
    families = connected_components(candidates).withColumnsRenamed({"node": "doc_id", "component": "family"}).checkpoint()

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["doc_id"].to_numpy()
        linked = set_links([shingle_set(t, words) for t in rows["text"]], percent)
        if key[1] != key[2]:  # rows of one block meet in that block's own task
            own = rows["_block"].to_numpy()
            linked &= own[:, None] != own
        a, b = joining_links(linked, keys)
        return pd.DataFrame({"a": a, "b": b})

    dealt = block_pairs(texts.join(families.hint("shuffle_hash"), "doc_id"), "family", "doc_id", block_rows)
    link = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    links = dealt.groupBy("family", "_left", "_right").applyInPandas(compare, link)
    components = connected_components(links.unionByName(repeated))
    found = described.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
