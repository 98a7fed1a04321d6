"""Reading the campaign tables.

``read_table`` loads one table from a folder of Parquet tables
(``<folder>/<name>.parquet``), checks it against its declared schema and
returns the columns in declared order.  ``CampaignTables`` bundles the four
inputs of the campaign job.

Key uniqueness of ``contacts`` and ``assignment2`` is enforced inside the
query plan (``unique_by_key``): the rows are grouped by key anyway before
they are joined to per-contact aggregates, so the check costs no extra pass
and the job fails with a clear message when a key repeats.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLE_SCHEMAS, check_schema
from .storage import stored_bytes


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Read and shuffled in parts of this size, so that a task's memory does not grow with the tables.
# Files are several times smaller than their rows in memory, which a broadcast must hold.
# Long jobs are chains of queries: what a query shuffled leaves the disks when it ends, not when memory is next collected.
_SESSION_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.sources.fileCompressionFactor": "8.0",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BYTES_PER_PARTITION = 8 << 20  # of a table's files


def suit_session(spark: SparkSession, path: str) -> None:
    """Prepare the session for a table as large as the files at ``path``.

    Shuffles start with a partition for each 8 MB of the largest table read so far;
    adaptive execution merges small ones.  Settings that the session has are kept.
    """
    for key, value in _SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    needed = math.ceil(stored_bytes(spark, path) / _BYTES_PER_PARTITION)
    if needed > int(spark.conf.get(_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_PARTITIONS, str(needed))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder`` and check it against the declared schema."""
    declared = TABLE_SCHEMAS[name]
    suit_session(spark, table_path(folder, name))
    df = spark.read.parquet(table_path(folder, name))
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


@dataclass(frozen=True)
class CampaignTables:
    """The four raw inputs of the campaign job, schema-checked."""

    contacts: DataFrame
    assignment: DataFrame
    acts: DataFrame
    actions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CampaignTables":
        return cls(
            contacts=read_table(spark, folder, "contacts"),
            assignment=read_table(spark, folder, "assignment2"),
            acts=read_table(spark, folder, "acts"),
            actions=read_table(spark, folder, "actions"),
        )


def guarded(value: Column, bad: Column, message: str) -> Column:
    """``value``, or a job failure with ``message`` on rows where ``bad`` holds."""
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)


def unique_by_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """One row per key, failing the job if any key occurs more than once.

    The grouping hash-partitions the table on its key, which the following
    join on that key reuses, so the check adds no shuffle of its own.  The
    key column itself carries the guard, so the check cannot be pruned away.
    """
    others = [c for c in df.columns if c != key]
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_key_rows"),
        *[F.any_value(c).alias(c) for c in others],
    )
    message = f"table {table} repeats a value of its key {key}"
    return grouped.select(
        guarded(F.col(key), F.col("_key_rows") > 1, message).alias(key), *others
    )
