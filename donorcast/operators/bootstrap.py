"""How much a total could have differed by luck."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def resampled_totals(rows: DataFrame, columns: list[str], seed: int, samples: int = 2000) -> DataFrame:
    """Totals of whole-number columns over samples of as many rows, drawn with replacement.

    Returns one row per ``sample`` with a double for each column.  Each row is
    drawn a Poisson number of times, and totals are scaled to the number of rows.
    Rows that are equal in all columns are drawn together, by a generator seeded
    with their values, so the result depends on the seed and the rows alone.
    """
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_key", F.xxhash64(*columns))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((samples, len(columns) + 1), np.int64)
        for batch in batches:
            values = np.column_stack([np.ones(len(batch), np.int64), batch[columns].to_numpy(np.int64)])
            for n, key, row in zip(batch["_n"], batch["_key"], values):
                times = np.random.default_rng([seed, int(key) % 2**64]).poisson(n, samples)
                totals += times[:, None] * row
        yield pd.DataFrame(totals, columns=["_drawn", *columns]).assign(sample=np.arange(samples, dtype=np.int32))

    drawn = counted.mapInPandas(draw, ", ".join(f"{c} bigint" for c in ("_drawn", *columns, "sample")))
    totals = drawn.groupBy("sample").agg(*(F.sum(c).alias(c) for c in ("_drawn", *columns)))
    size = rows.count()
    return totals.where("_drawn > 0").select("sample", *((F.col(c) * (F.lit(float(size)) / F.col("_drawn"))).alias(c) for c in columns))
