"""Exact row positions without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one
task.  The operators here give the same exact positions while keeping the
work spread out:

* ``ordered_positions``: global 1-based position in a sort order.  Rows are
  range-partitioned and sorted (as ``orderBy`` does), each row's index within
  its partition comes from ``monotonically_increasing_id`` (which encodes the
  partition and the index), and the partition offsets come from a per-
  partition count.  Only one row per partition is aggregated and broadcast,
  a size bounded by the partition count.

* ``stratified_ranks``: 1-based rank within a stratum along a uniform hash.
  The hash's leading bits cut every stratum into ordered buckets; rows are
  ranked within (stratum, bucket), and bucket offsets are cumulative counts
  over the small (stratum, bucket) table.  A stratum holding most rows is
  still spread over all buckets, so no task sees a whole hot stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33


def ordered_positions(
    df: DataFrame, order: list[Column], num_partitions: int | None = None, name: str = "position"
) -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's place in ``order``.

    ``order`` must be a total order (break ties with a key) for positions to
    be reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    with_ids = sorted_df.withColumn("_row_id", F.monotonically_increasing_id())
    # The positions must come from one materialisation of the sort; a reliable
    # checkpoint pins it (and cuts the lineage) before offsets are computed.
    with_ids = with_ids.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _INDEX_BITS)
    index = F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = with_ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    return (
        with_ids.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + index + F.lit(1))
        .drop("_part", "_offset", "_row_id")
    )


def stratified_ranks(
    df: DataFrame,
    strata: list[str],
    hash_col: str,
    key: str | list[str],
    name: str = "rank",
    bucket_bits: int = 14,
    size: str | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1-based rank within its stratum ordered by (hash, key).

    ``size`` names a further column for the stratum's row count.
    ``hash_col`` must be a 64-bit hash of the key (uniform over its range);
    its top ``bucket_bits`` bits order the buckets.
    """
    bucket = F.shiftrightunsigned(F.col(hash_col), 64 - bucket_bits)
    # Unsigned order of the hash, so that bucket order and row order agree.
    unsigned = F.col(hash_col).bitwiseXOR(F.lit(-(1 << 63)))
    keyed = df.withColumn("_bucket", bucket).withColumn("_order", unsigned)
    counts = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    w_cum = Window.partitionBy(*strata).orderBy("_bucket")
    offsets = counts.select(
        *strata, "_bucket", (F.sum("_rows").over(w_cum) - F.col("_rows")).alias("_offset"),
        *([F.sum("_rows").over(Window.partitionBy(*strata)).alias(size)] if size else []),
    )
    ties = [key] if isinstance(key, str) else list(key)
    w_row = Window.partitionBy(*strata, "_bucket").orderBy("_order", *ties)
    ranked = keyed.withColumn("_in_bucket", F.row_number().over(w_row))
    # The offsets table has one row per (stratum, bucket): at most
    # 2**bucket_bits rows per stratum, so it is joined by broadcast only
    # when the strata are few; otherwise as a regular join.
    return (
        ranked.join(offsets, [*strata, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_in_bucket")).cast("long"))
        .drop("_bucket", "_order", "_offset", "_in_bucket")
    )
