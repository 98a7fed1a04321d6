"""Shards that follow a Hilbert curve through several metadata columns.

Each column is quantised into levels that hold about equally many rows.  The
levels are a cell of a grid, and a Hilbert curve visits all cells so that
neighbours on the curve are neighbours in every dimension.  Rows are ordered
by their cell's place on the curve and cut into runs of equal row counts, so
each shard covers a small range of every column and readers can skip shards
by any of them.

No global sort is needed: the position of a row is the number of rows in
earlier cells plus its rank within its own part of a cell.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 64  # a cell is ranked in so many parts, so a crowded cell is not one task


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """The place of a grid point on the Hilbert curve (Skilling's transform)."""
    x, high = list(point), 1 << (bits - 1)
    step = high
    while step > 1:
        for i in range(len(x)):
            if x[i] & step:
                x[0] ^= step - 1
            else:
                swap = (x[0] ^ x[i]) & (step - 1)
                x[0] ^= swap
                x[i] ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, step = 0, high
    while step > 1:
        if x[-1] & step:
            flip ^= step - 1
        step >>= 1
    x = [v ^ flip for v in x]
    index = 0
    for bit in range(bits - 1, -1, -1):
        for v in x:
            index = index << 1 | (v >> bit & 1)
    return index


def _text_cuts(rows: DataFrame, column: str, levels: int) -> list[str]:
    """Values of a text column that cut its rows into about ``levels`` equal parts, in order.

    The distinct values, with their numbers of rows, are dealt into ranges; each
    range sends its first value and its sum.
    """
    values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = values.repartitionByRange(8 * levels, "value").groupBy(F.spark_partition_id()).agg(F.min("value").alias("first"), F.sum("n").alias("n"))
    found = ranges.orderBy("first").collect()
    total, before, cuts = sum(r.n for r in found), 0, {}
    for r in found:
        cuts.setdefault(before * levels // total, r.first)  # the first range that begins at or after each part
        before += r.n
    return [value for part, value in cuts.items() if part]


def _levels(rows: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """For each column, the level from 0 to 2^bits - 1; null is level 0."""
    text = {c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)}
    cuts = [k / 2**bits for k in range(1, 2**bits)]
    numbers = [c for c in columns if c not in text]
    bounds = rows.agg(F.count(F.lit(1)), *(F.percentile_approx(F.col(c).cast("double"), cuts, 2000).alias(c) for c in numbers)).first()
    above = {c: [F.col(c).cast("double") > float(b) for b in sorted(set(bounds[c] or []))] for c in numbers}
    above |= {c: [F.col(c) >= value for value in _text_cuts(rows, c, 2**bits)] for c in text}
    return [F.coalesce(sum((test.cast("int") for test in above[c]), F.lit(0)), F.lit(0)) for c in columns]


def hilbert_shards(rows: DataFrame, columns: list[str], order: list[str], shards: int, bits: int = 4) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (the place within it, from 0).

    Shards differ by at most one row.  ``order`` breaks ties within a cell and
    should identify a row; rows equal in all of it may swap places.  Columns
    named shard, slot or starting with an underscore are replaced.  An empty
    table stays empty.
    """
    if bits * len(columns) > 16:
        raise ValueError("the grid has more than 65,536 cells: use fewer columns or bits")
    spark = rows.sparkSession
    size = 2**bits
    cells = [(sum(v * size**k for k, v in enumerate(p)), hilbert_index(p, bits)) for p in product(range(size), repeat=len(columns))]
    curve = spark.createDataFrame(cells, "_cell int, _place int")
    cell = sum((level * size**k for k, level in enumerate(_levels(rows, columns, bits))), F.lit(0))
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS))
    placed = rows.withColumns({"_cell": cell.cast("int"), "_part": part}).join(F.broadcast(curve), "_cell")

    # At most cells x PARTS rows, however many rows there are.
    counts = placed.groupBy("_place", "_part").agg(F.count(F.lit(1)).alias("_n"))
    along = Window.orderBy("_place", "_part")
    before = counts.select(
        "_place", "_part",
        (F.sum("_n").over(along) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_all"),
    )
    rank = F.row_number().over(Window.partitionBy("_place", "_part").orderBy(*order)) - 1
    at = placed.withColumn("_rank", rank).join(before, ["_place", "_part"]).withColumn("_at", F.col("_before") + F.col("_rank"))
    at = at.withColumn("shard", F.expr(f"int(_at * {shards} div _all)"))
    at = at.withColumn("slot", F.expr(f"_at - (shard * _all + {shards - 1}) div {shards}"))
    return at.select(*(c for c in rows.columns if c not in ("shard", "slot")), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, in curve order, as Parquet."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
