"""Exact duplicates by sorting documents by their content.

Sampled splitters deal the texts into ranges of their first bytes, each range is
sorted (spilling to disk where needed), and equal texts end up side by side.
Every text is compared in full with the one before it, and one row of each run
of equal texts stays.

The document's key is the last part of the sort order, so a text with very many
copies spreads over several ranges like any others.  A run that crosses a border
is joined afterwards from the runs at the borders, at most two for each range.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from donorcast.sources.storage import publish_parquet, workspace

_FIRST, _LAST = 1, 2  # places of a run in its range; a lone run has both
_HEAD = 32  # bytes of a text that the splitters look at before its digest


def plain_case(text: Column) -> Column:
    """The text with A to Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _marked_runs(schema: T.StructType):
    """A function that marks the runs of equal texts in a sorted range ``(doc_id, text_sha256, text)``."""
    arrow = to_arrow_schema(schema)

    def rows(found: pa.RecordBatch, starts: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        """Rows of whole runs that begin at ``starts``; ``edge`` says where each run lies in the range."""
        sizes = np.diff([*starts, found.num_rows])
        first = np.repeat(starts, sizes)
        here = TaskContext.get().partitionId()
        return pa.RecordBatch.from_arrays([
            found.column(0), found.column(1), found.column(0).take(pa.array(first)), pa.array(np.repeat(sizes, sizes), pa.int64()),
            pa.array(np.arange(found.num_rows) == first), pa.array(np.full(found.num_rows, here), pa.int32()), pa.array(np.repeat(edge, sizes), pa.int32()),
        ], schema=arrow)

    def long_run(parts: list[pa.RecordBatch], edge: int) -> Iterator[pa.RecordBatch]:
        """Rows of one run that came in several batches."""
        size, keep = sum(p.num_rows for p in parts), parts[0].column(0)[0]
        for k, part in enumerate(parts):
            n = part.num_rows
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(1), pa.array([keep.as_py()] * n, arrow.field(2).type), pa.array(np.full(n, size), pa.int64()),
                pa.array((np.arange(n) == 0) & (k == 0)), pa.array(np.full(n, TaskContext.get().partitionId()), pa.int32()), pa.array(np.full(n, edge), pa.int32()),
            ], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, open_run, place = None, [], _FIRST
        for batch in batches:
            if not batch.num_rows:
                continue
            texts, found = batch.column(2), batch.select([0, 1])
            equal = pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
            equal = np.concatenate([[before is not None and texts[0].as_py() == before], equal]).astype(bool)
            before = texts[len(texts) - 1].as_py()
            starts = np.flatnonzero(~equal)
            if not len(starts):
                open_run.append(found)
                continue
            if starts[0]:
                open_run.append(found.slice(0, starts[0]))
            if open_run:
                yield from long_run(open_run, place)
                place = 0
            if len(starts) > 1:
                edge = np.zeros(len(starts) - 1, np.int32)
                edge[0], place = place, 0
                yield rows(found.slice(starts[0], starts[-1] - starts[0]), starts[:-1] - starts[0], edge)
            open_run = [found.slice(starts[-1])]
        if open_run:
            yield from long_run(open_run, place | _LAST)

    return run


def _bridges(marked: DataFrame) -> list[tuple]:
    """Runs that continue across borders: range, place in it, whole size, kept id, whether the run begins there."""
    edges = marked.where("edge > 0").groupBy("range", "edge").agg(
        F.first("text_sha256").alias("digest"), F.first("group_size").alias("size"), F.first("keep_id").alias("keep")
    ).orderBy("range", "edge").collect()
    out = []
    for _, same in groupby(edges, key=lambda e: e.digest):  # ranges are in order, so equal texts are neighbours here too
        chain = list(same)
        if len(chain) > 1:
            size = sum(e["size"] for e in chain)
            out += [(e["range"], e.edge, size, chain[0].keep, k == 0) for k, e in enumerate(chain)]
    return out


def exact_duplicates(docs: DataFrame, keep: str = "smallest", text: Column | None = None) -> DataFrame:
    """Group documents ``(doc_id, text)`` with equal texts; one of each group stays.

    ``keep`` names the doc_id that stays, the smallest or the largest; null ids
    come last.  Texts are compared as ``text`` gives them, by default with A to Z
    in lower case and null as empty.  Returns per input row: doc_id, keep_id,
    group_size, kept (true for one row of each group, also where a doc_id
    repeats) and text_sha256.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    spark = docs.sparkSession
    content = plain_case(F.col("text")) if text is None else text
    key = F.asc_nulls_last("doc_id") if keep == "smallest" else F.desc_nulls_last("doc_id")
    texts = docs.select("doc_id", content.alias("text")).select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "text")
    order = [F.substring(F.col("text").cast("binary"), 1, _HEAD), F.col("text_sha256"), key]
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("text_sha256", T.StringType()), T.StructField("keep_id", kind), T.StructField("group_size", T.LongType()),
        T.StructField("kept", T.BooleanType()), T.StructField("range", T.IntegerType()), T.StructField("edge", T.IntegerType()),
    ])
    marked = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_marked_runs(schema), schema)
    marked = spark.read.schema(schema).parquet(publish_parquet(marked, workspace(spark, "exact_duplicates")))
    bridge = T.StructType([schema["range"], schema["edge"], T.StructField("_size", T.LongType()), T.StructField("_keep", kind), T.StructField("_begins", T.BooleanType())])
    joined = marked.join(F.broadcast(spark.createDataFrame(_bridges(marked), bridge)), ["range", "edge"], "left")  # two rows a range at most
    crossing = F.col("_size").isNotNull()
    return joined.select(
        "doc_id", F.when(crossing, F.col("_keep")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("_begins", F.lit(True))).alias("kept"), "text_sha256",
    )
