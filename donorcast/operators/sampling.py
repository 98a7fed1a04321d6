"""Reproducible exact splits and cross-validation folds.

Every random choice is a seeded hash of the row's key, so the same seed and
input give the same split whatever the input order or partitioning.  Class
counts are exact: a stratum of m rows gets exactly round-half-to-even(share x
m) training rows (the rounding rule of the campaign's original tooling), and
folds differ in size by at most one row.  Ranks come from
``stratified_ranks``, which never puts a whole stratum into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import exact_share, floor_share, seeded_hash
from .ranking import stratified_ranks


def stratified_split(
    df: DataFrame,
    strata: list[str] | None,
    key: list[str] | str,
    share: str,
    seed: int,
    salt: str,
    unstratified_floor: bool = False,
) -> DataFrame:
    """``df`` with ``in_train``: exactly round-half-even(share * m) rows per stratum.

    With ``strata`` None the whole input is one stratum; ``unstratified_floor``
    then takes floor(share * n) rows instead of rounding.
    """
    keys = [key] if isinstance(key, str) else list(key)
    h = seeded_hash(seed, salt, *keys)
    work = df.withColumn("_h", h).withColumn("_one", F.lit(0))
    groups = list(strata) if strata else ["_one"]
    ranked = stratified_ranks(work, groups, "_h", keys, name="_rank", size="_m")
    target = floor_share("_m", share) if (unstratified_floor and not strata) else exact_share("_m", share)
    return ranked.withColumn("in_train", F.col("_rank") <= target).drop("_h", "_one", "_rank", "_m")


def assign_folds(df: DataFrame, key: list[str], n_folds: int, seed: int, salt: str = "fold") -> DataFrame:
    """``df`` with ``fold`` in 0..k-1: random folds of near-equal size.

    k is ``n_folds``, or the row count when rows are fewer.  Rows are ranked
    by a seeded hash and dealt round-robin, so fold sizes differ by at most one.
    """
    work = df.withColumn("_h", seeded_hash(seed, salt, *key)).withColumn("_one", F.lit(0))
    ranked = stratified_ranks(work, ["_one"], "_h", list(key), name="_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % F.lit(n_folds)).cast("int")).drop("_h", "_one", "_rank")


def effective_folds(n_rows: int, n_folds: int) -> int:
    """Fold count: ``n_folds``, or the row count when rows are fewer."""
    return max(1, min(n_folds, n_rows))
