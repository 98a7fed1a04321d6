"""Scoring, decisions and campaign-economics reports for a stored model.

These jobs take a model as a coefficient table (a mapping from term to
coefficient) and apply it to the feature table: per-contact decisions for the
cohort to be scored, and back-tests on the cohort whose outcome is known.
``FIXED_RESPONSE`` and ``FIXED_AMOUNT`` are a stored pair of coefficients
used by the ``*_fixed`` jobs; the trained models of ``plans.models`` plug
into the same functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_PARAMS, CampaignParams
from ..operators import scoring as ops
from ..operators.features import feature_table
from ..operators.ranking import ordered_positions
from ..sources.sinks import export_predictions, read_tsv, write_tsv
from ..sources.storage import checkpoint_root, new_version, workspace
from ..sources.tables import CampaignTables
from .features import FEATURE_TABLE_SQL_TEMPLATE

# A stored pair of linear models (intercept and term coefficients).
# Response: logit of the probability of giving.  Amount: log of the gift.
FIXED_RESPONSE: dict[str, float] = {
    "intercept": -3.5,
    "num_donations": 0.25,
    "log1p_years_since_latest_donation": -0.3,
    "donated_june17": 0.2,
}
FIXED_AMOUNT: dict[str, float] = {
    "intercept": 0.1,
    "log1p_average_do_amount": 0.6,
    "log1p_max_do_donation": 0.3,
}

SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("contact_id", T.LongType()), T.StructField("solicit", T.IntegerType())]
)


def _features(spark: SparkSession, data_dir: str, cohort: int, params: CampaignParams) -> DataFrame:
    return feature_table(CampaignTables.load(spark, data_dir), params, cohort=cohort)


def decisions(
    features: DataFrame,
    response: Mapping[str, float],
    amount: Mapping[str, float],
    cost: float,
    keep: list[str] | None = None,
) -> DataFrame:
    return ops.score_contacts(features, response, amount, cost, keep)


def decisions_fixed_coefficients(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS
) -> DataFrame:
    """Score the scoring cohort with the stored coefficients and decide."""
    return decisions(_features(spark, data_dir, 0, params), FIXED_RESPONSE, FIXED_AMOUNT, params.cost)


def solicit_count_fixed(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """How many scoring contacts are solicited, skipped and left undecided."""
    return ops.solicit_counts(decisions_fixed_coefficients(spark, data_dir, params))


def deliver_submission(decided: DataFrame, path: str) -> DataFrame:
    """Write the (contact_id, solicit) list as TSV and return it read back, in key order."""
    spark = decided.sparkSession
    write_tsv(decided.select("contact_id", "solicit"), path, ["contact_id"])
    return read_tsv(spark, path, SUBMISSION_SCHEMA).orderBy("contact_id")


def submission_list_fixed(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """The decision list of the stored coefficients, written as TSV."""
    base = out_dir or workspace(spark, "submission_list_fixed", data_dir)
    decided = decisions_fixed_coefficients(spark, data_dir, params)
    return deliver_submission(decided, new_version(base))


def predictions_export_fixed(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """Per-contact probability, gift, score and decision, exported to files."""
    base = out_dir or workspace(spark, "predictions_export_fixed", data_dir)
    paths = export_predictions(decisions_fixed_coefficients(spark, data_dir, params), base)
    return spark.read.parquet(paths["parquet"])


def _calibration_scores(spark: SparkSession, data_dir: str, params: CampaignParams) -> DataFrame:
    feats = _features(spark, data_dir, 1, params)
    return decisions(feats, FIXED_RESPONSE, FIXED_AMOUNT, params.cost, keep=["final_amount", "will_donate"])


def response_brier_fixed(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Brier score of the stored response coefficients on the known outcomes."""
    feats = _features(spark, data_dir, 1, params)
    prob = ops.logistic(ops.linear_predictor(FIXED_RESPONSE))
    return ops.brier(feats.select("will_donate", prob.alias("prob")))


def amount_error_fixed(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Squared errors of the stored amount coefficients on responders."""
    feats = _features(spark, data_dir, 1, params).where(F.col("final_amount") > 0)
    rows = feats.select("final_amount", ops.linear_predictor(FIXED_AMOUNT).alias("eta"))
    return ops.amount_errors(rows, "final_amount", "eta")


def campaign_profit_backtest(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS
) -> DataFrame:
    """Profit of the stored rule on the calibration cohort versus soliciting all."""
    return ops.profit_backtest(_calibration_scores(spark, data_dir, params), "final_amount", params.cost)


def profit_by_cost(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Solicited count and back-tested profit at each cost of the grid."""
    scored = _calibration_scores(spark, data_dir, params)
    return ops.profit_by_cost(scored, "final_amount", list(params.cost_grid))


def score_decile_gains(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Responders and revenue per tenth of the calibration cohort ranked by score."""
    scored = _calibration_scores(spark, data_dir, params)
    checkpoint_root(spark)
    # Stored once: the sort samples its input, and the count reads it again.
    valid = scored.where(F.col("score").isNotNull() & ~F.isnan("score")).checkpoint()
    positioned = ordered_positions(valid, [F.col("score").desc(), F.col("contact_id").asc()])
    n = max(valid.count(), 1)
    decile = (F.expr(f"(10 * (position - 1)) div {n}") + 1).cast("int")
    return (
        positioned.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("contacts"),
            F.count_if(F.col("will_donate") == 1).alias("responders"),
            F.sum("final_amount").alias("revenue"),
            F.avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .orderBy("decile")
    )


def expected_campaign_profit_fixed(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS
) -> DataFrame:
    """Expected revenue, cost and profit of the contacts the stored rule selects."""
    return ops.expected_profit(decisions_fixed_coefficients(spark, data_dir, params), params.cost)


# DuckDB statements of the fixed-coefficient jobs, over the feature-table
# statement of ``plans.features``.
_COHORT_FEATURES_SQL = FEATURE_TABLE_SQL_TEMPLATE.format(extra="", where="WHERE calibration = {cohort}")

_FIXED_SCORES_SQL = """
WITH f AS ({features}),
t AS (
    SELECT *,
           CASE WHEN years_since_latest_donation > -1 THEN ln(1 + years_since_latest_donation) END AS l_recency,
           CASE WHEN average_do_amount > -1 THEN ln(1 + average_do_amount) END AS l_avg_gift,
           CASE WHEN max_do_donation > -1 THEN ln(1 + max_do_donation) END AS l_max_gift
    FROM f
),
s AS (
    SELECT *,
           1.0::DOUBLE / (1.0::DOUBLE + exp(-(-3.5::DOUBLE + 0.25::DOUBLE * num_donations
               + -0.3::DOUBLE * l_recency + 0.2::DOUBLE * donated_june17))) AS prob,
           exp(0.1::DOUBLE + 0.6::DOUBLE * l_avg_gift + 0.3::DOUBLE * l_max_gift) AS amount
    FROM t
)
SELECT contact_id, final_amount, will_donate, prob, amount, prob * amount AS score,
       CAST(CASE WHEN prob * amount IS NULL OR isnan(prob * amount) THEN NULL
                 WHEN prob * amount >= 2.0 THEN 1 ELSE 0 END AS INTEGER) AS solicit
FROM s
"""

SCORING_FIXED_SCORES_SQL = _FIXED_SCORES_SQL.format(features=_COHORT_FEATURES_SQL.format(cohort=0))
CALIBRATION_FIXED_SCORES_SQL = _FIXED_SCORES_SQL.format(features=_COHORT_FEATURES_SQL.format(cohort=1))

DECISIONS_FIXED_COEFFICIENTS_SQL = f"""
SELECT contact_id, prob, amount, score, solicit FROM ({SCORING_FIXED_SCORES_SQL})
"""

SOLICIT_COUNT_FIXED_SQL = f"""
SELECT count(*) AS scored,
       count(*) FILTER (WHERE solicit = 1) AS solicited,
       count(*) FILTER (WHERE solicit = 0) AS skipped,
       count(*) FILTER (WHERE solicit IS NULL) AS undecided
FROM ({SCORING_FIXED_SCORES_SQL})
"""

SUBMISSION_LIST_FIXED_SQL = f"""
SELECT contact_id, solicit FROM ({SCORING_FIXED_SCORES_SQL}) ORDER BY contact_id
"""

RESPONSE_BRIER_FIXED_SQL = f"""
SELECT avg(power(will_donate - prob, 2)) FILTER (WHERE prob IS NOT NULL AND NOT isnan(prob)) AS brier,
       count(*) FILTER (WHERE prob IS NOT NULL AND NOT isnan(prob)) AS rows,
       count(*) FILTER (WHERE prob IS NULL OR isnan(prob)) AS excluded
FROM ({CALIBRATION_FIXED_SCORES_SQL})
"""

AMOUNT_ERROR_FIXED_SQL = f"""
WITH r AS (
    SELECT final_amount AS a, 0.1::DOUBLE + 0.6::DOUBLE * l_avg_gift + 0.3::DOUBLE * l_max_gift AS eta
    FROM (
        SELECT final_amount,
               CASE WHEN average_do_amount > -1 THEN ln(1 + average_do_amount) END AS l_avg_gift,
               CASE WHEN max_do_donation > -1 THEN ln(1 + max_do_donation) END AS l_max_gift
        FROM ({_COHORT_FEATURES_SQL.format(cohort=1)})
        WHERE final_amount > 0
    )
)
SELECT avg(power(ln(a) - eta, 2)) AS mse_log,
       avg(power(a - exp(eta), 2)) AS mse_amount,
       avg(power(ln(a) - exp(eta), 2)) AS mse_mixed,
       count(*) AS rows
FROM r WHERE eta IS NOT NULL AND NOT isnan(eta)
"""

CAMPAIGN_PROFIT_BACKTEST_SQL = f"""
WITH s AS ({CALIBRATION_FIXED_SCORES_SQL})
SELECT count(*) FILTER (WHERE solicit = 1) AS solicited,
       coalesce(sum(final_amount) FILTER (WHERE solicit = 1), 0.0) AS revenue,
       2.0 * count(*) FILTER (WHERE solicit = 1) AS cost,
       coalesce(sum(final_amount) FILTER (WHERE solicit = 1), 0.0) - 2.0 * count(*) FILTER (WHERE solicit = 1) AS profit,
       coalesce(sum(final_amount - 2.0), 0.0) AS profit_all
FROM s
"""

PROFIT_BY_COST_SQL = f"""
WITH s AS (SELECT * FROM ({CALIBRATION_FIXED_SCORES_SQL}) WHERE score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT unnest([0.5, 1.0, 2.0, 3.0, 5.0, 10.0]::DOUBLE[]) AS cost)
SELECT c.cost,
       count(s.contact_id) AS solicited,
       coalesce(sum(s.score - c.cost), 0.0) AS expected_profit,
       coalesce(sum(s.final_amount - c.cost), 0.0) AS actual_profit
FROM c LEFT JOIN s ON s.score >= c.cost
GROUP BY c.cost ORDER BY c.cost
"""

SCORE_DECILE_GAINS_SQL = f"""
WITH s AS (SELECT * FROM ({CALIBRATION_FIXED_SCORES_SQL}) WHERE score IS NOT NULL AND NOT isnan(score)),
p AS (SELECT *, row_number() OVER (ORDER BY score DESC, contact_id ASC) AS position,
             count(*) OVER () AS n FROM s)
SELECT CAST((10 * (position - 1)) // n + 1 AS INTEGER) AS decile,
       count(*) AS contacts,
       count(*) FILTER (WHERE will_donate = 1) AS responders,
       sum(final_amount) AS revenue,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM p GROUP BY 1 ORDER BY 1
"""

EXPECTED_CAMPAIGN_PROFIT_FIXED_SQL = f"""
WITH s AS ({SCORING_FIXED_SCORES_SQL})
SELECT count(*) FILTER (WHERE solicit = 1) AS solicited,
       coalesce(sum(score) FILTER (WHERE solicit = 1), 0.0) AS expected_revenue,
       2.0 * count(*) FILTER (WHERE solicit = 1) AS cost,
       coalesce(sum(score) FILTER (WHERE solicit = 1), 0.0) - 2.0 * count(*) FILTER (WHERE solicit = 1) AS expected_profit
FROM s
"""


def _title_group() -> Column:
    return (
        F.when(F.col("is_female") == 1, F.lit("female"))
        .when(F.col("is_male") == 1, F.lit("male"))
        .when(F.col("is_couple") == 1, F.lit("couple"))
        .when(F.col("is_gender_unknown") == 1, F.lit("unknown"))
        .otherwise(F.lit("other"))
    )


def _recency_band() -> Column:
    y = F.col("years_since_latest_donation")
    return (
        F.when(F.col("num_donations") == 0, F.lit("no gift"))
        .when(y < 1, F.lit("under 1 year"))
        .when(y < 2, F.lit("1 to 2 years"))
        .when(y < 5, F.lit("2 to 5 years"))
        .otherwise(F.lit("5 years or more"))
    )


def segment_profit_backtest(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS
) -> DataFrame:
    """Where the stored rule gains or loses: back-tested profit per title group and recency band.

    For each (title group, band of years since the last one-off gift) of the
    calibration cohort: contacts, solicited by the rule, responders, profit
    of the rule (solicited contacts' gifts minus their cost) and profit of
    soliciting everyone.
    """
    feats = _features(spark, data_dir, 1, params).withColumns(
        {"title_group": _title_group(), "recency_band": _recency_band()}
    )
    scored = decisions(feats, FIXED_RESPONSE, FIXED_AMOUNT, params.cost, keep=["final_amount", "title_group", "recency_band"])
    return ops.segment_backtest(scored, "final_amount", params.cost, [F.col("title_group"), F.col("recency_band")])


SEGMENT_PROFIT_BACKTEST_SQL = f"""
WITH s AS (SELECT * FROM ({CALIBRATION_FIXED_SCORES_SQL})),
f AS (SELECT contact_id, is_female, is_male, is_couple, is_gender_unknown, num_donations, years_since_latest_donation
      FROM ({_COHORT_FEATURES_SQL.format(cohort=1)})),
j AS (
    SELECT s.*,
        CASE WHEN is_female = 1 THEN 'female' WHEN is_male = 1 THEN 'male' WHEN is_couple = 1 THEN 'couple'
             WHEN is_gender_unknown = 1 THEN 'unknown' ELSE 'other' END AS title_group,
        CASE WHEN num_donations = 0 THEN 'no gift' WHEN years_since_latest_donation < 1 THEN 'under 1 year'
             WHEN years_since_latest_donation < 2 THEN '1 to 2 years' WHEN years_since_latest_donation < 5 THEN '2 to 5 years'
             ELSE '5 years or more' END AS recency_band
    FROM s JOIN f USING (contact_id)
)
SELECT title_group, recency_band, count(*) AS contacts,
       count(*) FILTER (WHERE solicit = 1) AS solicited,
       count(*) FILTER (WHERE final_amount > 0) AS responders,
       coalesce(sum(final_amount - 2.0) FILTER (WHERE solicit = 1), 0.0) AS profit_rule,
       coalesce(sum(final_amount - 2.0), 0.0) AS profit_all
FROM j GROUP BY 1, 2
"""
