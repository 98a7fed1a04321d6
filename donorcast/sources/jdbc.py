"""Loading the campaign tables from the charity's relational database.

``snapshot_load`` copies the four tables into Parquet with the declared
schemas.  Large tables are read in parallel slices of their numeric key
(``partitionColumn`` with bounds from the source).  Each slice has a
connection of its own, so load from a source that does not change meanwhile
(a replica or a snapshot).  After writing, each table is counted back and compared with the source
count; a difference fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLE_KEYS, TABLE_SCHEMAS, check_schema
from .storage import new_version


def read_source_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], num_partitions: int = 8
) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` slices of its key."""
    key = TABLE_KEYS[table]
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=properties)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(
            url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions, properties=properties,
        )
    declared = TABLE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def snapshot_load(
    spark: SparkSession, url: str, out_dir: str, properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Copy contacts, assignment2, acts and actions into ``out_dir`` as Parquet.

    Returns one row per table with the rows written.  Keys may be NULL in
    the source; rows with a NULL key are read by an extra slice, as Spark's
    partitioned JDBC reader includes them in its first partition.
    """
    props = dict(properties or {})
    version = new_version(out_dir)
    counts = []
    for table in ["contacts", "assignment2", "acts", "actions"]:
        src_count = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) c", properties=props).first()["n"]
        df = read_source_table(spark, url, table, props, num_partitions)
        path = f"{version}/{table}.parquet"
        df.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        check_schema(table, written.schema, TABLE_SCHEMAS[table])
        n = written.count()
        if n != int(src_count):
            raise RuntimeError(f"{table}: wrote {n} rows, source has {src_count}")
        counts.append((table, n))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
