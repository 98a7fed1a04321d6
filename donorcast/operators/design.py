"""Design matrices of the two campaign models.

Terms are plain columns so that the same names drive fitting (the solvers
read term columns) and scoring (``operators.scoring.term_column``).
``log1p_<feature>`` is ln(1 + feature), NULL where feature <= -1; other
terms are the feature as a double.  There is no intercept column: the
solvers fit an unpenalised intercept themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import log_or_null
from .scoring import term_column

# Terms of the response model, in order.
RESPONSE_TERMS = [
    "log1p_conversion_rate",
    "conversion_rate",
    "log1p_years_since_latest_donation",
    "log1p_years_since_first_donation_ever",
    "may_june_conversion",
    "log1p_time_todonate_ratio",
    "consistency",
    "log1p_consistency",
    "average_do_amount",
    "num_solicitations",
    "avg_summer_donations",
    "avg_overall_amount",
    "max_summer_donation",
    "num_donations",
    "num_summer_donations",
    "max_do_donation",
    "is_female",
    "is_male",
    "is_couple",
    "is_gender_unknown",
    "pa_donor",
    "max_overall_donation",
    "donated_june16",
    "donated_june17",
]

# Terms of the gift-size model, in order.
AMOUNT_TERMS = [
    "log1p_max_do_donation",
    "log1p_average_do_amount",
    "log1p_max_overall_donation",
    "log1p_avg_overall_amount",
    "log1p_max_summer_donation",
    "log1p_avg_summer_donations",
]

# The 24 non-key feature columns SMOTE interpolates (labels included).
SMOTE_COLUMNS = [
    "final_amount", "will_donate", "years_since_latest_donation", "years_since_first_donation_ever",
    "average_do_amount", "num_donations", "num_solicitations", "conversion_rate", "pa_donor",
    "time_todonate_ratio", "consistency", "max_do_donation", "max_overall_donation",
    "avg_overall_amount", "max_summer_donation", "avg_summer_donations", "num_summer_donations",
    "may_june_conversion", "is_female", "is_male", "is_gender_unknown", "is_couple",
    "donated_june16", "donated_june17",
]


def response_design(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """keys, label (will_donate as double) and the 24 response terms."""
    keys = keys or ["contact_id"]
    return features.select(
        *keys,
        F.col("will_donate").cast("double").alias("label"),
        *[term_column(t).alias(t) for t in RESPONSE_TERMS],
    )


def amount_design(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """keys, log_amount (ln of the gift, NULL when not positive) and the 6 terms."""
    keys = keys or ["contact_id"]
    return features.select(
        *keys,
        log_or_null("final_amount").alias("log_amount"),
        *[term_column(t).alias(t) for t in AMOUNT_TERMS],
    )


def complete_rows(design: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where none of ``columns`` is NULL (or NaN)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return design.where(cond)
