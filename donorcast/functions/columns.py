"""Column expressions shared by the campaign jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """A code as the business reads it: trimmed and upper-cased (NULL stays NULL)."""
    return F.upper(F.trim(col(c)))


def zero_if_null(c: str | Column, zero=0) -> Column:
    """IFNULL(x, 0)."""
    return F.coalesce(col(c), F.lit(zero))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the divisor is 0 or either side is NULL.

    ``try_divide`` yields NULL on a zero divisor instead of failing under
    ANSI mode; the NULL then becomes 0, as the features require.
    """
    return F.coalesce(
        F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0)
    )


def flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def years_since(d: str | Column, as_of: date | Column, days_per_year: int = 365) -> Column:
    """Days from ``d`` to ``as_of`` divided by ``days_per_year`` (double)."""
    return F.datediff(F.lit(as_of), col(d)).cast("double") / F.lit(float(days_per_year))


def in_months(d: str | Column, months: Iterable[int]) -> Column:
    return F.month(col(d)).isin(list(months))


def in_months_of_years(d: str | Column, months: Iterable[int], years: Iterable[int]) -> Column:
    return F.month(col(d)).isin(list(months)) & F.year(col(d)).isin(list(years))


def in_month_of_year(d: str | Column, year: int, month: int) -> Column:
    return (F.year(col(d)) == F.lit(year)) & (F.month(col(d)) == F.lit(month))


def log1p_term(c: str | Column) -> Column:
    """ln(1 + x) as a double; NULL where x <= -1 (the log is undefined)."""
    x = col(c).cast("double")
    return F.when(x > F.lit(-1.0), F.log1p(x))


def log_or_null(c: str | Column) -> Column:
    """ln(x) for x > 0, else NULL."""
    x = col(c).cast("double")
    return F.when(x > F.lit(0.0), F.log(x))


def mean_of(total: str | Column, count: str | Column) -> Column:
    """Exact decimal sum divided by count, as a double; NULL for no rows."""
    return F.try_divide(col(total).cast("double"), col(count).cast("double"))


def seeded_hash(seed: int, salt: str, *cols: str | Column) -> Column:
    """A 64-bit hash of the row's key, fixed by seed and purpose.

    It depends only on the key values, never on input order or
    partitioning, which makes every random choice reproducible.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[col(c) for c in cols])


def seeded_uniform(seed: int, salt: str, *cols: str | Column) -> Column:
    """A number in [0, 1) derived from ``seeded_hash`` (53 bits of it)."""
    h = seeded_hash(seed, salt, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def exact_share(n: str | Column, share: str) -> Column:
    """round-half-to-even(share * n), computed exactly in decimal arithmetic."""
    return F.bround(
        col(n).cast("decimal(20,0)") * F.lit(Decimal(share)), 0
    ).cast("long")


def floor_share(n: str | Column, share: str) -> Column:
    """floor(share * n), computed exactly in decimal arithmetic."""
    return F.floor(col(n).cast("decimal(20,0)") * F.lit(Decimal(share))).cast("long")
