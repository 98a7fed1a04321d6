"""Writing deliverables: decision lists and prediction exports.

The decision list is tab-separated text without a header, NULL written as
``NA``, one line per contact in key order.  It is written by range-
partitioned, sorted tasks rather than by one task: the part files of the
folder are in key order, so concatenating them in name order yields the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .storage import new_version


def write_tsv(df: DataFrame, path: str, order_by: list[str]) -> str:
    """Write ``df`` sorted by ``order_by`` as header-less TSV with NULL as NA."""
    (
        df.orderBy(*order_by)
        .write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", "false")
        .option("nullValue", "NA")
        .csv(path)
    )
    return path


def read_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("nullValue", "NA")
        .csv(path)
    )


def export_predictions(df: DataFrame, base: str) -> dict[str, str]:
    """Write the rows as a Parquet folder and as a CSV folder with a header.

    Doubles keep full precision in both (CSV uses the shortest text that
    reads back to the same double); NULLs stay NULL (empty CSV fields).
    """
    version = new_version(base)
    parquet_path = f"{version}/parquet"
    csv_path = f"{version}/csv"
    df.write.mode("errorifexists").parquet(parquet_path)
    # The text copy comes from the stored rows, so the scores are computed once.
    stored = df.sparkSession.read.parquet(parquet_path)
    stored.write.mode("errorifexists").option("header", "true").csv(csv_path)
    return {"parquet": parquet_path, "csv": csv_path}
