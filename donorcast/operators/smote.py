"""Synthetic minority oversampling (SMOTE, Chawla et al. 2002).

Each minority row x gets ``dup_size`` synthetic rows x + g * (y - x), where y
is one of its k nearest minority class-mates (chosen by a seeded hash) and g
in [0, 1) is one seeded number per synthetic row, shared by all columns.
Synthetic rows keep the parent's ``contact_id`` and carry ``copy`` = 1, 2,
...; original rows have ``copy`` = 0.  Everything is a join of the minority
rows with their neighbour list and the neighbour's coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import seeded_hash, seeded_uniform
from .neighbours import exact_neighbours


def minority_class(df: DataFrame, label: str) -> tuple[int, int]:
    """(minority label value, its row count); on a tie the class 1."""
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect() if r[0] is not None}
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    return (1, n1) if n1 <= n0 else (0, n0)


def smote(
    df: DataFrame,
    key: str,
    label: str,
    columns: list[str],
    k: int,
    dup_size: int,
    seed: int,
) -> DataFrame:
    """``df`` (copy 0) plus ``dup_size`` synthetic rows per minority row.

    ``columns`` are the interpolated columns (cast to double); the label
    column is among them or constant within the minority.
    """
    value, size = minority_class(df, label)
    k_eff = max(0, min(k, size - 1))
    base = df.select(F.col(key), F.lit(0).alias("copy"), *[F.col(c).cast("double").alias(c) for c in columns])
    minority = df.where(F.col(label) == F.lit(value))
    if size == 0 or dup_size <= 0:
        return base
    neighbours = exact_neighbours(minority, key, columns, k_eff)
    copies = minority.select(
        F.col(key), F.explode(F.sequence(F.lit(1), F.lit(dup_size))).alias("copy"),
        *[F.col(c).cast("double").alias(c) for c in columns],
    )
    if k_eff == 0:
        # A lone minority row has no class-mate: its synthetic row is itself.
        return base.unionByName(copies)
    pick = (F.pmod(seeded_hash(seed, "smote_pick", key, "copy"), F.lit(k_eff)) + 1).cast("int")
    chosen = copies.withColumn("rank", pick).join(
        neighbours.select(F.col("contact_id").alias(key), "rank", "neighbour_id"), [key, "rank"]
    )
    mates = minority.select(
        F.col(key).alias("neighbour_id"), *[F.col(c).cast("double").alias(f"_y_{c}") for c in columns]
    )
    g = seeded_uniform(seed, "smote_gap", key, "copy")
    synthetic = chosen.join(mates, "neighbour_id").withColumn("_g", g).select(
        F.col(key), "copy",
        *[(F.col(c) + F.col("_g") * (F.col(f"_y_{c}") - F.col(c))).alias(c) for c in columns],
    )
    return base.unionByName(synthetic)
