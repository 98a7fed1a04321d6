"""Per-contact features of the campaign spine.

Design
------
The features come from two fact tables (payments and solicitations) and one
dimension (contacts).  Each fact table is scanned once and reduced to one row
per contact by a single conditional aggregate: every feature family is a
``sum``/``count``/``min``/``max`` over ``F.when(condition, value)``, so all
families share the scan, and Spark's partial (map-side) aggregation collapses
hot contacts, such as the placeholder that books anonymous gifts, before the
shuffle.  The per-contact aggregates are then left-joined to the spine on
``contact_id``; the aggregates are already hash-partitioned on that key, so
the joins only shuffle the spine.  History is aggregated before any join, and
nothing is ever collected to the driver.

The spine and the contact table are de-duplicated by key inside the plan
(``unique_by_key``), which both validates them and provides the partitioning
the joins reuse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CampaignParams
from ..functions.columns import (
    flag,
    in_month_of_year,
    in_months,
    in_months_of_years,
    mean_of,
    norm_code,
    safe_ratio,
    years_since,
    zero_if_null,
)
from ..sources.schemas import MONEY_SUM
from ..sources.tables import CampaignTables, unique_by_key
from .curation import distinct_actions, latest_acts

# Output columns of the feature table, in order.
FEATURE_COLUMNS = [
    "contact_id",
    "final_amount",
    "will_donate",
    "years_since_latest_donation",
    "years_since_first_donation_ever",
    "average_do_amount",
    "num_donations",
    "num_solicitations",
    "conversion_rate",
    "pa_donor",
    "time_todonate_ratio",
    "consistency",
    "max_do_donation",
    "max_overall_donation",
    "avg_overall_amount",
    "max_summer_donation",
    "avg_summer_donations",
    "num_summer_donations",
    "may_june_conversion",
    "is_female",
    "is_male",
    "is_gender_unknown",
    "is_couple",
    "donated_june16",
    "donated_june17",
]

# The 22 history and title features (everything but key and labels).
HISTORY_FEATURES = FEATURE_COLUMNS[3:]


def _when(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def acts_by_contact(clean_acts: DataFrame, params: CampaignParams) -> DataFrame:
    """One row per payer with every payment aggregate the features need.

    ``clean_acts`` must hold one row per payment id (see ``latest_acts``).
    """
    typ = norm_code("act_type_id")
    gift = typ == F.lit(params.gift_type)
    recurring = typ == F.lit(params.recurring_type)
    amount = F.col("amount")
    d = F.col("act_date")
    summer = in_months(d, params.season_months)
    window = in_months_of_years(d, params.window_months, params.window_years)
    aggs = [
        # Gift dates count whatever the amount, NULL included.
        F.min(_when(gift, d)).alias("gift_first_date"),
        F.max(_when(gift, d)).alias("gift_last_date"),
        # Gift amounts: NULL amounts are skipped by count/sum/max.
        F.count(_when(gift, amount)).alias("gift_n"),
        F.sum(_when(gift, amount)).cast(MONEY_SUM).alias("gift_sum"),
        F.max(_when(gift, amount)).alias("gift_max"),
        # Every payment type, unknown and NULL codes included.
        F.count(amount).alias("any_n"),
        F.sum(amount).cast(MONEY_SUM).alias("any_sum"),
        F.max(amount).alias("any_max"),
        # Summer months of any year; rows are counted by date.
        F.count(_when(summer, d)).alias("summer_rows"),
        F.count(_when(summer, amount)).alias("summer_n"),
        F.sum(_when(summer, amount)).cast(MONEY_SUM).alias("summer_sum"),
        F.max(_when(summer, amount)).alias("summer_max"),
        # Automatic deductions: total of non-NULL amounts.
        F.sum(_when(recurring, amount)).cast(MONEY_SUM).alias("recurring_sum"),
        # Payments of any type in the campaign's season, counted by row.
        F.count(_when(window, d)).alias("window_payments"),
    ]
    for name, year, month in params.anniversaries:
        positive = in_month_of_year(d, year, month) & (amount > F.lit(0))
        aggs.append(F.max(flag(positive)).alias(f"_{name}"))
    return clean_acts.groupBy("contact_id").agg(*aggs)


def actions_by_contact(clean_actions: DataFrame, params: CampaignParams) -> DataFrame:
    """One row per recipient: solicitations overall and in the campaign season.

    ``clean_actions`` must hold one row per solicitation id.
    """
    d = F.col("action_date")
    window = in_months_of_years(d, params.window_months, params.window_years)
    return clean_actions.groupBy("contact_id").agg(
        F.count(d).alias("solicitations"),
        F.count(_when(window, d)).alias("window_solicitations"),
    )


def title_flags(contacts: DataFrame, params: CampaignParams) -> DataFrame:
    """Four 0/1 title indicators per contact record (key ``contact_id``).

    NULL titles count as unknown; unlisted titles get four zeros.  Spine
    contacts without a record get four zeros through the left join.
    """
    title = F.coalesce(norm_code("prefix_id"), F.lit("0"))
    unknown = list(params.unknown_titles)
    if "0" not in unknown:
        # NULL is unknown even when the code list does not name "0".
        unknown_cond = title.isin(unknown) | F.col("prefix_id").isNull()
    else:
        unknown_cond = title.isin(unknown)
    return contacts.select(
        F.col("id").alias("contact_id"),
        flag(title.isin(list(params.female_titles))).alias("is_female"),
        flag(title.isin(list(params.male_titles))).alias("is_male"),
        flag(unknown_cond).alias("is_gender_unknown"),
        flag(title.isin(list(params.couple_titles))).alias("is_couple"),
    )


# Feature expressions over the joined aggregates -----------------------------


def _recency(params: CampaignParams, as_of: Column | date) -> dict[str, Column]:
    return {
        "years_since_latest_donation": zero_if_null(years_since("gift_last_date", as_of, params.days_per_year), 0.0),
        "years_since_first_donation_ever": zero_if_null(years_since("gift_first_date", as_of, params.days_per_year), 0.0),
    }


def _frequency_value() -> dict[str, Column]:
    return {
        "average_do_amount": zero_if_null(mean_of("gift_sum", "gift_n"), 0.0),
        "num_donations": zero_if_null("gift_n", 0).cast("long"),
        "max_do_donation": zero_if_null(F.col("gift_max").cast("double"), 0.0),
    }


def _cadence() -> dict[str, Column]:
    latest = F.col("years_since_latest_donation")
    first = F.col("years_since_first_donation_ever")
    consistency = safe_ratio(first - latest, "num_donations")
    return {
        "consistency": consistency,
        "time_todonate_ratio": safe_ratio(latest, consistency),
    }


def _overall() -> dict[str, Column]:
    return {
        "max_overall_donation": zero_if_null(F.col("any_max").cast("double"), 0.0),
        "avg_overall_amount": zero_if_null(mean_of("any_sum", "any_n"), 0.0),
    }


def _summer() -> dict[str, Column]:
    return {
        "max_summer_donation": zero_if_null(F.col("summer_max").cast("double"), 0.0),
        "avg_summer_donations": zero_if_null(mean_of("summer_sum", "summer_n"), 0.0),
        "num_summer_donations": zero_if_null("summer_rows", 0).cast("long"),
    }


def _recurring() -> dict[str, Column]:
    return {"pa_donor": flag(F.col("recurring_sum") > F.lit(0))}


def _solicitations(with_gifts: bool) -> dict[str, Column]:
    out = {"num_solicitations": zero_if_null("solicitations", 0).cast("long")}
    if with_gifts:
        out["conversion_rate"] = safe_ratio("num_donations", "solicitations")
    return out


def _window_conversion() -> dict[str, Column]:
    return {
        "may_june_conversion": safe_ratio(
            zero_if_null("window_payments", 0), "window_solicitations"
        )
    }


def _anniversaries(params: CampaignParams) -> dict[str, Column]:
    return {name: zero_if_null(f"_{name}", 0).cast("int") for name in params.anniversary_columns}


def _labels() -> dict[str, Column]:
    return {
        "final_amount": zero_if_null(F.col("amount").cast("double"), 0.0),
        "will_donate": zero_if_null("donation", 0).cast("int"),
    }


_TITLE_COLUMNS = ["is_female", "is_male", "is_gender_unknown", "is_couple"]


def with_history_features(rows: DataFrame, params: CampaignParams, as_of: Column) -> DataFrame:
    """Add the history features to rows that hold the payment and solicitation aggregates, as of a date of their own."""
    for stage in (
        _recency(params, as_of), _frequency_value(), _overall(), _summer(), _recurring(), _anniversaries(params),
        _solicitations(True), _window_conversion(), _cadence(),
    ):
        rows = rows.withColumns(stage)
    return rows


def with_title_flags(rows: DataFrame, tables: CampaignTables, params: CampaignParams) -> DataFrame:
    """Add the four title indicators; contacts without a record get zeros."""
    flagged = rows.join(contacts_by_key(tables, params), "contact_id", "left")
    return flagged.withColumns({c: zero_if_null(c, 0).cast("int") for c in _TITLE_COLUMNS})


def spine(tables: CampaignTables, cohort: int | None = None) -> DataFrame:
    """The campaign target list, one row per contact, optionally one cohort."""
    s = unique_by_key(tables.assignment, "contact_id", "assignment2")
    if cohort is not None:
        s = s.where(F.col("calibration") == F.lit(cohort))
    return s


def clean_acts(tables: CampaignTables) -> DataFrame:
    return latest_acts(tables.acts)


def clean_actions(tables: CampaignTables) -> DataFrame:
    return distinct_actions(tables.actions.select("id", "contact_id", "action_date"))


def contacts_by_key(tables: CampaignTables, params: CampaignParams) -> DataFrame:
    """Title flags per contact record, one row per key (a repeated key fails).

    The integer flags are computed before the key check, so the check is a
    hash aggregate over fixed-width columns.
    """
    flags = title_flags(tables.contacts.select("id", "prefix_id"), params)
    return unique_by_key(flags, "contact_id", "contacts")


def build_features(
    tables: CampaignTables,
    params: CampaignParams,
    columns: list[str],
    cohort: int | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Spine rows with the requested feature columns (and spine columns in ``keep``).

    Only the inputs the requested columns depend on are read and joined.
    """
    wanted = set(columns)
    acts_cols = {
        "years_since_latest_donation", "years_since_first_donation_ever",
        "average_do_amount", "num_donations", "max_do_donation",
        "consistency", "time_todonate_ratio", "max_overall_donation",
        "avg_overall_amount", "max_summer_donation", "avg_summer_donations",
        "num_summer_donations", "pa_donor", "conversion_rate",
        "may_june_conversion", *params.anniversary_columns,
    }
    actions_cols = {"num_solicitations", "conversion_rate", "may_june_conversion"}
    title_cols = set(_TITLE_COLUMNS)

    df = spine(tables, cohort)
    if wanted & acts_cols:
        df = df.join(acts_by_contact(clean_acts(tables), params), "contact_id", "left")
    if wanted & actions_cols:
        df = df.join(actions_by_contact(clean_actions(tables), params), "contact_id", "left")
    if wanted & title_cols:
        df = df.join(contacts_by_key(tables, params), "contact_id", "left")

    stages: list[dict[str, Column]] = [_labels()]
    if wanted & acts_cols:
        stages += [_recency(params, params.as_of), _frequency_value(), _overall(), _summer(),
                   _recurring(), _anniversaries(params)]
    if wanted & actions_cols:
        stages += [_solicitations(bool(wanted & acts_cols))]
        if "may_june_conversion" in wanted:
            stages += [_window_conversion()]
    if wanted & {"consistency", "time_todonate_ratio"}:
        stages += [_cadence()]
    for stage in stages:
        df = df.withColumns(stage)
    if wanted & title_cols:
        df = df.withColumns({c: zero_if_null(c, 0).cast("int") for c in _TITLE_COLUMNS})
    return df.select("contact_id", *[c for c in columns if c != "contact_id"], *(keep or []))


def feature_table(
    tables: CampaignTables,
    params: CampaignParams,
    cohort: int | None = None,
    with_calibration: bool = False,
) -> DataFrame:
    """The 25-column feature table for one cohort (or both), unordered."""
    keep = ["calibration"] if with_calibration else None
    return build_features(tables, params, FEATURE_COLUMNS, cohort=cohort, keep=keep)
