"""Approximate statistics with bounded memory per group.

* ``campaign_reach``: distinct recipients and givers per campaign code from
  HyperLogLog++ sketches (``approx_count_distinct``); a hot campaign costs
  one sketch, not a set of contacts.
* ``gift_quantiles``: amount quantiles per payment type from Spark's
  mergeable quantile summaries (``percentile_approx``), whose rank error is
  at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import norm_code

QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def campaign_reach(actions: DataFrame, acts: DataFrame, rsd: float = 0.01) -> DataFrame:
    sent = actions.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.approx_count_distinct("contact_id", rsd).alias("recipients")
    )
    given = acts.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.approx_count_distinct("contact_id", rsd).alias("givers")
    )
    return sent.join(given, "campaign_id", "full").select(
        "campaign_id",
        F.coalesce("recipients", F.lit(0)).cast("long").alias("recipients"),
        F.coalesce("givers", F.lit(0)).cast("long").alias("givers"),
    )


def gift_quantiles(
    clean_acts: DataFrame, types: list[str], quantiles: list[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """One row per (type, q): an amount whose rank is within n / accuracy of q * n."""
    typed = clean_acts.withColumn("act_type", norm_code("act_type_id")).where(
        F.col("act_type").isin(types) & F.col("amount").isNotNull()
    )
    qs = typed.groupBy("act_type").agg(
        F.percentile_approx(F.col("amount").cast("double"), quantiles, accuracy).alias("_qs")
    )
    spark = clean_acts.sparkSession
    grid = spark.createDataFrame(
        [(t, i, float(q)) for t in types for i, q in enumerate(quantiles)], "act_type string, _i int, q double"
    )
    return grid.join(qs, "act_type", "left").select(
        "act_type", "q", F.when(F.col("_qs").isNotNull(), F.col("_qs")[F.col("_i")]).alias("amount")
    )
