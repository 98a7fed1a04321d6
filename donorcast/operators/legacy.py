"""The feature table as the campaign's original database query computed it.

The curated feature table (``operators.features``) de-duplicates the feeds,
normalises codes and divides in floating point.  The original query ran in a
MySQL-style database over the raw tables, and its numbers differ in known
ways; this job reproduces them so that old and new tables can be compared:

* no de-duplication: re-delivered copies and superseded payment versions
  all count;
* codes are compared case-insensitively with trailing spaces ignored (a
  PAD SPACE collation), leading spaces kept;
* every ``/`` is exact decimal division rounded half-up to the dividend's
  scale plus 4 digits: years since a gift have 4 decimals, averages of
  amounts 6, count ratios 4, and the cadence ratios 8;
* the June flags test one arbitrary amount of the month (the database's
  loose grouping); here the amount of the month's first row in key order
  (smallest ``id``, then ``loaded_at``), the row a clustered-key scan
  returns first;
* a NULL title becomes the code ``0``.

Values are returned as doubles, as the original client received them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CampaignParams
from ..functions.columns import flag, in_month_of_year, in_months, in_months_of_years
from ..sources.tables import CampaignTables, unique_by_key

LEGACY_COLUMNS = [
    "contact_id", "final_amount", "will_donate", "years_since_latest_donation",
    "years_since_first_donation_ever", "average_do_amount", "num_donations", "num_solicitations",
    "conversion_rate", "pa_doner", "time_todonate_ratio", "consistency", "max_do_donation",
    "max_overall_donation", "avg_overall_amount", "max_summer_donation", "avg_summer_donations",
    "num_summer_donations", "may_june_conversion", "is_female", "is_male", "is_gender_unkown",
    "is_couple", "donated_june16", "donated_june17", "calibration",
]


def _code(c: str) -> Column:
    """A code as a case-insensitive PAD SPACE collation compares it."""
    return F.upper(F.rtrim(F.col(c)))


def _div(num: Column, den: Column, scale: int) -> Column:
    """Decimal division rounded half-up to ``scale`` digits; NULL on a zero divisor.

    Operands are decimal(20, 8), so Spark carries 18 digits of quotient
    before the final rounding (wide enough that rounding twice never
    differs from rounding the exact quotient in practice).
    """
    q = F.try_divide(num.cast("decimal(20,8)"), den.cast("decimal(20,8)"))
    return F.round(q, scale)


def legacy_feature_table(tables: CampaignTables, params: CampaignParams, cohort: int | None = None) -> DataFrame:
    """One row per target of a cohort, or of both, with ``LEGACY_COLUMNS``."""
    acts = tables.acts
    gift = _code("act_type_id") == F.lit(params.gift_type)
    recurring = _code("act_type_id") == F.lit(params.recurring_type)
    d, amount = F.col("act_date"), F.col("amount")
    summer = in_months(d, params.season_months)
    window = in_months_of_years(d, params.window_months, params.window_years)
    first_row = F.struct(F.col("id"), F.col("loaded_at"))
    aggs = [
        F.max(F.when(gift, d)).alias("g_last"), F.min(F.when(gift, d)).alias("g_first"),
        F.sum(F.when(gift, amount)).alias("g_sum"), F.count(F.when(gift, amount)).alias("g_n"),
        F.max(F.when(gift, amount)).alias("g_max"),
        F.max(amount).alias("a_max"), F.sum(amount).alias("a_sum"), F.count(amount).alias("a_n"),
        F.max(F.when(summer, amount)).alias("s_max"), F.sum(F.when(summer, amount)).alias("s_sum"),
        F.count(F.when(summer, amount)).alias("s_n"), F.count(F.when(summer, d)).alias("s_rows"),
        F.sum(F.when(recurring, amount)).alias("pa_sum"),
        F.count(F.when(window, d)).alias("w_acts"),
    ]
    for name, year, month in params.anniversaries:
        in_month = in_month_of_year(d, year, month)
        aggs.append(F.min_by(F.when(in_month, amount), F.when(in_month, first_row)).alias(f"_{name}"))
    per_contact = acts.groupBy("contact_id").agg(*aggs)
    ad = F.col("action_date")
    sol = tables.actions.groupBy("contact_id").agg(
        F.count(ad).alias("n_sol"),
        F.count(F.when(in_months_of_years(ad, params.window_months, params.window_years), ad)).alias("w_sol"),
    )
    title = F.upper(F.rtrim(F.coalesce(F.col("prefix_id"), F.lit("0"))))
    titles = unique_by_key(
        tables.contacts.select(
            F.col("id").alias("contact_id"),
            flag(title.isin(list(params.female_titles))).alias("is_female"),
            flag(title.isin(list(params.male_titles))).alias("is_male"),
            flag(title.isin(list(params.unknown_titles))).alias("is_gender_unkown"),
            flag(title.isin(list(params.couple_titles))).alias("is_couple"),
        ),
        "contact_id", "contacts",
    )
    spine = unique_by_key(tables.assignment, "contact_id", "assignment2")
    if cohort is not None:
        spine = spine.where(F.col("calibration") == F.lit(cohort))
    df = spine.join(per_contact, "contact_id", "left").join(sol, "contact_id", "left").join(titles, "contact_id", "left")

    as_of = F.lit(params.as_of)
    days = F.lit(params.days_per_year)
    latest = _div(F.datediff(as_of, F.col("g_last")), days, 4)
    first = _div(F.datediff(as_of, F.col("g_first")), days, 4)
    consistency = _div(first - latest, F.col("g_n"), 8)

    def z(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(0.0))

    out = {
        "calibration": F.col("calibration").cast("int"),
        "final_amount": z(F.col("amount")),
        "will_donate": F.coalesce(F.col("donation"), F.lit(0)).cast("int"),
        "years_since_latest_donation": z(latest),
        "years_since_first_donation_ever": z(first),
        "average_do_amount": z(_div(F.col("g_sum"), F.col("g_n"), 6)),
        "num_donations": F.coalesce(F.col("g_n"), F.lit(0)).cast("long"),
        "num_solicitations": F.coalesce(F.col("n_sol"), F.lit(0)).cast("long"),
        "conversion_rate": z(_div(F.col("g_n"), F.col("n_sol"), 4)),
        "pa_doner": flag(F.col("pa_sum") > 0),
        "time_todonate_ratio": z(_div(latest, consistency, 8)),
        "consistency": z(consistency),
        "max_do_donation": z(F.col("g_max")),
        "max_overall_donation": z(F.col("a_max")),
        "avg_overall_amount": z(_div(F.col("a_sum"), F.col("a_n"), 6)),
        "max_summer_donation": z(F.col("s_max")),
        "avg_summer_donations": z(_div(F.col("s_sum"), F.col("s_n"), 6)),
        "num_summer_donations": F.coalesce(F.col("s_rows"), F.lit(0)).cast("long"),
        "may_june_conversion": z(_div(F.coalesce(F.col("w_acts"), F.lit(0)), F.col("w_sol"), 4)),
        "is_female": F.coalesce(F.col("is_female"), F.lit(0)),
        "is_male": F.coalesce(F.col("is_male"), F.lit(0)),
        "is_gender_unkown": F.coalesce(F.col("is_gender_unkown"), F.lit(0)),
        "is_couple": F.coalesce(F.col("is_couple"), F.lit(0)),
    }
    for name in params.anniversary_columns:
        out[name] = flag(F.col(f"_{name}") > 0)
    return df.select("contact_id", *[out[c].alias(c) for c in LEGACY_COLUMNS[1:]])
