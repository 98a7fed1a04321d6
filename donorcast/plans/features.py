"""Feature jobs: the per-contact feature families and the feature tables.

Every job reads the four campaign tables from a folder of Parquet tables and
returns a DataFrame.  The family jobs cover both cohorts of the spine (one
row per ``assignment2`` row); the feature-table jobs assemble all 25 columns
for one cohort, or for both in the persisted snapshot that training and
scoring filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, CampaignParams
from ..operators.features import FEATURE_COLUMNS, build_features, feature_table
from ..operators.legacy import legacy_feature_table
from ..sources.storage import publish_parquet, read_published, workspace
from ..sources.tables import CampaignTables


def _family(spark: SparkSession, data_dir: str, columns: list[str], params: CampaignParams) -> DataFrame:
    tables = CampaignTables.load(spark, data_dir)
    return build_features(tables, params, ["contact_id", *columns])


def recency_features(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Years from the latest and the first one-off gift to the as-of date."""
    return _family(spark, data_dir, ["years_since_latest_donation", "years_since_first_donation_ever"], params)


def gift_frequency_value(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Count, mean and largest amount of one-off gifts with an amount."""
    return _family(spark, data_dir, ["average_do_amount", "num_donations", "max_do_donation"], params)


def solicitation_conversion(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Solicitations received and lifetime gifts per solicitation."""
    return _family(spark, data_dir, ["num_solicitations", "conversion_rate"], params)


def gift_cadence(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Typical time between gifts (span / gifts) and how overdue the next one is."""
    return _family(spark, data_dir, ["time_todonate_ratio", "consistency"], params)


def overall_amounts(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Largest and mean amount over payments of every type."""
    return _family(spark, data_dir, ["max_overall_donation", "avg_overall_amount"], params)


def summer_giving(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Largest, mean and number of payments in the summer months of any year."""
    return _family(
        spark, data_dir, ["max_summer_donation", "avg_summer_donations", "num_summer_donations"], params
    )


def recurring_donor_flag(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """1 when the automatic deductions of a contact total more than 0."""
    return _family(spark, data_dir, ["pa_donor"], params)


def may_june_conversion(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Payments per solicitation in the campaign's season of recent years."""
    return _family(spark, data_dir, ["may_june_conversion"], params)


def title_gender_flags(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Four title indicators from the contact record."""
    return _family(spark, data_dir, ["is_female", "is_male", "is_gender_unknown", "is_couple"], params)


def june_anniversary_flags(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Whether the contact paid something in the same month of earlier years."""
    return _family(spark, data_dir, params.anniversary_columns, params)


def _cohort_table(
    spark: SparkSession, data_dir: str, cohort: int, job: str,
    params: CampaignParams, out_dir: str | None,
) -> DataFrame:
    tables = CampaignTables.load(spark, data_dir)
    base = out_dir or workspace(spark, job, data_dir)
    publish_parquet(feature_table(tables, params, cohort=cohort), base)
    return read_published(spark, base).orderBy("final_amount", "contact_id")


def calibration_feature_table(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """The 25-column feature table of the training cohort, written and read back.

    Ordered by campaign amount, then contact.
    """
    return _cohort_table(spark, data_dir, 1, "calibration_feature_table", params, out_dir)


def scoring_feature_table(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """The same table for the cohort to be scored (outcomes unknown, zero-filled)."""
    return _cohort_table(spark, data_dir, 0, "scoring_feature_table", params, out_dir)


def build_feature_snapshot(
    tables: CampaignTables, params: CampaignParams, base: str
) -> str:
    """Write the both-cohort feature table, partitioned by calibration."""
    df = feature_table(tables, params, cohort=None, with_calibration=True)
    return publish_parquet(df, base, partition_by=["calibration"])


def feature_snapshot(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the feature table once for both cohorts and publish it.

    Training and scoring then filter one persisted table on ``calibration``
    (partition pruning), instead of recomputing the history per cohort.
    """
    tables = CampaignTables.load(spark, data_dir)
    base = out_dir or workspace(spark, "feature_snapshot", data_dir)
    build_feature_snapshot(tables, params, base)
    return read_published(spark, base).select(*FEATURE_COLUMNS, F.col("calibration").cast("int"))


def legacy_features(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS
) -> DataFrame:
    """The feature table of both cohorts with the original database's semantics.

    Raw rows (no de-duplication), padded case-insensitive codes, decimal
    division with its rounding and loose-grouping June flags; for comparing
    the curated table with the numbers the campaign was first built on.
    """
    tables = CampaignTables.load(spark, data_dir)
    return legacy_feature_table(tables, params).orderBy("final_amount", "contact_id")


# DuckDB statement of the feature table, one subquery per feature family,
# written independently of the single-scan Spark plan above.  Tests run it
# over the same Parquet tables (registered as views under their table names)
# and compare it with the Spark jobs.  ``{where}`` selects the cohort.
FEATURE_TABLE_SQL_TEMPLATE = """
WITH clean_acts AS (
    SELECT id, contact_id, amount, act_date, upper(trim(act_type_id)) AS act_type
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM acts)
    WHERE rn = 1
),
clean_actions AS (SELECT DISTINCT id, contact_id, action_date FROM actions),
gifts AS (
    SELECT contact_id,
           datediff('day', max(act_date), DATE '2018-06-25') / 365.0 AS latest,
           datediff('day', min(act_date), DATE '2018-06-25') / 365.0 AS first,
           CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
           count(amount) AS n,
           CAST(max(amount) AS DOUBLE) AS max_amount
    FROM clean_acts WHERE act_type = 'DO' GROUP BY contact_id
),
sol AS (SELECT contact_id, count(action_date) AS n FROM clean_actions GROUP BY contact_id),
overall AS (
    SELECT contact_id, CAST(max(amount) AS DOUBLE) AS max_amount,
           CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount
    FROM clean_acts GROUP BY contact_id
),
summer AS (
    SELECT contact_id, CAST(max(amount) AS DOUBLE) AS max_amount,
           CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
           count(act_date) AS n
    FROM clean_acts WHERE month(act_date) IN (5, 6, 7, 8) GROUP BY contact_id
),
pa AS (SELECT contact_id, sum(amount) AS total FROM clean_acts WHERE act_type = 'PA' GROUP BY contact_id),
mj_acts AS (
    SELECT contact_id, count(*) AS d FROM clean_acts
    WHERE month(act_date) IN (5, 6) AND year(act_date) IN (2015, 2016, 2017, 2018)
    GROUP BY contact_id
),
mj_sol AS (
    SELECT contact_id, count(*) AS s FROM clean_actions
    WHERE month(action_date) IN (5, 6) AND year(action_date) IN (2015, 2016, 2017, 2018)
    GROUP BY contact_id
),
june AS (
    SELECT contact_id,
           max(CASE WHEN year(act_date) = 2016 AND month(act_date) = 6 AND amount > 0 THEN 1 ELSE 0 END) AS j16,
           max(CASE WHEN year(act_date) = 2017 AND month(act_date) = 6 AND amount > 0 THEN 1 ELSE 0 END) AS j17
    FROM clean_acts GROUP BY contact_id
),
titles AS (SELECT id, upper(trim(prefix_id)) AS p, prefix_id IS NULL AS p_null FROM contacts),
base AS (
    SELECT s.contact_id, s.calibration,
           coalesce(CAST(s.amount AS DOUBLE), 0.0) AS final_amount,
           CAST(coalesce(s.donation, 0) AS INTEGER) AS will_donate,
           coalesce(g.latest, 0.0) AS years_since_latest_donation,
           coalesce(g.first, 0.0) AS years_since_first_donation_ever,
           coalesce(g.avg_amount, 0.0) AS average_do_amount,
           CAST(coalesce(g.n, 0) AS BIGINT) AS num_donations,
           CAST(coalesce(sol.n, 0) AS BIGINT) AS num_solicitations,
           CASE WHEN coalesce(sol.n, 0) = 0 THEN 0.0
                ELSE CAST(coalesce(g.n, 0) AS DOUBLE) / CAST(sol.n AS DOUBLE) END AS conversion_rate,
           CASE WHEN pa.total > 0 THEN 1 ELSE 0 END AS pa_donor,
           coalesce(g.max_amount, 0.0) AS max_do_donation,
           coalesce(overall.max_amount, 0.0) AS max_overall_donation,
           coalesce(overall.avg_amount, 0.0) AS avg_overall_amount,
           coalesce(summer.max_amount, 0.0) AS max_summer_donation,
           coalesce(summer.avg_amount, 0.0) AS avg_summer_donations,
           CAST(coalesce(summer.n, 0) AS BIGINT) AS num_summer_donations,
           CASE WHEN coalesce(mj_sol.s, 0) = 0 THEN 0.0
                ELSE CAST(coalesce(mj_acts.d, 0) AS DOUBLE) / CAST(mj_sol.s AS DOUBLE) END AS may_june_conversion,
           CASE WHEN t.p IN ('MME', 'MLLE') THEN 1 ELSE 0 END AS is_female,
           CASE WHEN t.p IN ('MR') THEN 1 ELSE 0 END AS is_male,
           CASE WHEN t.id IS NULL THEN 0 WHEN t.p_null THEN 1
                WHEN t.p IN ('AU', 'DR', 'NA', '0') THEN 1 ELSE 0 END AS is_gender_unknown,
           CASE WHEN t.p IN ('MMME') THEN 1 ELSE 0 END AS is_couple,
           coalesce(june.j16, 0) AS donated_june16,
           coalesce(june.j17, 0) AS donated_june17
    FROM assignment2 s
    LEFT JOIN gifts g ON g.contact_id = s.contact_id
    LEFT JOIN sol ON sol.contact_id = s.contact_id
    LEFT JOIN overall ON overall.contact_id = s.contact_id
    LEFT JOIN summer ON summer.contact_id = s.contact_id
    LEFT JOIN pa ON pa.contact_id = s.contact_id
    LEFT JOIN mj_acts ON mj_acts.contact_id = s.contact_id
    LEFT JOIN mj_sol ON mj_sol.contact_id = s.contact_id
    LEFT JOIN june ON june.contact_id = s.contact_id
    LEFT JOIN titles t ON t.id = s.contact_id
),
features AS (
    SELECT *,
           CASE WHEN num_donations = 0 THEN 0.0
                ELSE (years_since_first_donation_ever - years_since_latest_donation) / CAST(num_donations AS DOUBLE)
           END AS consistency
    FROM base
)
SELECT contact_id, final_amount, will_donate, years_since_latest_donation,
       years_since_first_donation_ever, average_do_amount, num_donations, num_solicitations,
       conversion_rate, CAST(pa_donor AS INTEGER) AS pa_donor,
       CASE WHEN consistency = 0 THEN 0.0 ELSE years_since_latest_donation / consistency END AS time_todonate_ratio,
       consistency, max_do_donation, max_overall_donation, avg_overall_amount,
       max_summer_donation, avg_summer_donations, num_summer_donations, may_june_conversion,
       CAST(is_female AS INTEGER) AS is_female, CAST(is_male AS INTEGER) AS is_male,
       CAST(is_gender_unknown AS INTEGER) AS is_gender_unknown, CAST(is_couple AS INTEGER) AS is_couple,
       CAST(donated_june16 AS INTEGER) AS donated_june16, CAST(donated_june17 AS INTEGER) AS donated_june17
       {extra}
FROM features
{where}
"""

CALIBRATION_FEATURE_TABLE_SQL = FEATURE_TABLE_SQL_TEMPLATE.format(
    extra="", where="WHERE calibration = 1 ORDER BY final_amount, contact_id"
)
SCORING_FEATURE_TABLE_SQL = FEATURE_TABLE_SQL_TEMPLATE.format(
    extra="", where="WHERE calibration = 0 ORDER BY final_amount, contact_id"
)
FEATURE_SNAPSHOT_SQL = FEATURE_TABLE_SQL_TEMPLATE.format(
    extra=", CAST(calibration AS INTEGER) AS calibration", where=""
)
ALL_COHORTS_FEATURES_SQL = FEATURE_TABLE_SQL_TEMPLATE.format(extra="", where="")


def family_sql(columns: list[str]) -> str:
    """DuckDB statement of one feature family over both cohorts."""
    return f"SELECT contact_id, {', '.join(columns)} FROM ({ALL_COHORTS_FEATURES_SQL})"


RECENCY_FEATURES_SQL = family_sql(["years_since_latest_donation", "years_since_first_donation_ever"])
GIFT_FREQUENCY_VALUE_SQL = family_sql(["average_do_amount", "num_donations", "max_do_donation"])
SOLICITATION_CONVERSION_SQL = family_sql(["num_solicitations", "conversion_rate"])
GIFT_CADENCE_SQL = family_sql(["time_todonate_ratio", "consistency"])
OVERALL_AMOUNTS_SQL = family_sql(["max_overall_donation", "avg_overall_amount"])
SUMMER_GIVING_SQL = family_sql(["max_summer_donation", "avg_summer_donations", "num_summer_donations"])
RECURRING_DONOR_FLAG_SQL = family_sql(["pa_donor"])
MAY_JUNE_CONVERSION_SQL = family_sql(["may_june_conversion"])
TITLE_GENDER_FLAGS_SQL = family_sql(["is_female", "is_male", "is_gender_unknown", "is_couple"])
JUNE_ANNIVERSARY_FLAGS_SQL = family_sql(["donated_june16", "donated_june17"])

# DuckDB statement of ``legacy_features``: raw rows, padded case-insensitive
# codes, quotients rounded to the dividend's scale plus four digits.
LEGACY_FEATURES_SQL = """
WITH paid AS (
    SELECT *, upper(rtrim(act_type_id)) AS code, month(act_date) AS m, year(act_date) AS y FROM acts
),
gifts AS (
    SELECT contact_id, count(amount) AS n, sum(amount) AS total, max(amount) AS largest,
           round(datediff('day', max(act_date), DATE '2018-06-25') / 365, 4) AS latest,
           round(datediff('day', min(act_date), DATE '2018-06-25') / 365, 4) AS first
    FROM paid WHERE code = 'DO' GROUP BY contact_id
),
paced AS (SELECT *, round((first - latest) / nullif(n, 0), 8) AS pace FROM gifts),
overall AS (
    SELECT contact_id, max(amount) AS largest, round(sum(amount) / nullif(count(amount), 0), 6) AS mean,
           coalesce(sum(amount) FILTER (code = 'PA'), 0) > 0 AS recurring,
           count(*) FILTER (m IN (5, 6) AND y BETWEEN 2015 AND 2018) AS in_window
    FROM paid GROUP BY contact_id
),
summer AS (
    SELECT contact_id, count(*) AS n, max(amount) AS largest, round(sum(amount) / nullif(count(amount), 0), 6) AS mean
    FROM paid WHERE m BETWEEN 5 AND 8 GROUP BY contact_id
),
june AS (
    SELECT contact_id, bool_or(y = 2016 AND amount > 0) AS in_2016, bool_or(y = 2017 AND amount > 0) AS in_2017
    FROM (SELECT *, row_number() OVER (PARTITION BY contact_id, y ORDER BY id, loaded_at) AS place
          FROM paid WHERE m = 6 AND y IN (2016, 2017))
    WHERE place = 1 GROUP BY contact_id
),
sent AS (
    SELECT contact_id, count(action_date) AS n,
           count(*) FILTER (month(action_date) IN (5, 6) AND year(action_date) BETWEEN 2015 AND 2018) AS in_window
    FROM actions GROUP BY contact_id
),
titles AS (SELECT id AS contact_id, upper(rtrim(coalesce(prefix_id, '0'))) AS title FROM contacts)
SELECT s.contact_id,
    CAST(coalesce(s.amount, 0) AS DOUBLE) AS final_amount,
    coalesce(s.donation, 0) AS will_donate,
    coalesce(g.latest, 0) AS years_since_latest_donation,
    coalesce(g.first, 0) AS years_since_first_donation_ever,
    coalesce(round(g.total / nullif(g.n, 0), 6), 0) AS average_do_amount,
    coalesce(g.n, 0) AS num_donations,
    coalesce(a.n, 0) AS num_solicitations,
    coalesce(round(g.n / nullif(a.n, 0), 4), 0) AS conversion_rate,
    CAST(coalesce(o.recurring, false) AS INTEGER) AS pa_doner,
    coalesce(round(g.latest / nullif(g.pace, 0), 8), 0) AS time_todonate_ratio,
    coalesce(g.pace, 0) AS consistency,
    CAST(coalesce(g.largest, 0) AS DOUBLE) AS max_do_donation,
    CAST(coalesce(o.largest, 0) AS DOUBLE) AS max_overall_donation,
    coalesce(o.mean, 0) AS avg_overall_amount,
    CAST(coalesce(w.largest, 0) AS DOUBLE) AS max_summer_donation,
    coalesce(w.mean, 0) AS avg_summer_donations,
    coalesce(w.n, 0) AS num_summer_donations,
    coalesce(round(coalesce(o.in_window, 0) / nullif(a.in_window, 0), 4), 0) AS may_june_conversion,
    CAST(coalesce(t.title IN ('MME', 'MLLE'), false) AS INTEGER) AS is_female,
    CAST(coalesce(t.title = 'MR', false) AS INTEGER) AS is_male,
    CAST(coalesce(t.title IN ('AU', 'DR', 'NA', '0'), false) AS INTEGER) AS is_gender_unkown,
    CAST(coalesce(t.title = 'MMME', false) AS INTEGER) AS is_couple,
    CAST(coalesce(j.in_2016, false) AS INTEGER) AS donated_june16,
    CAST(coalesce(j.in_2017, false) AS INTEGER) AS donated_june17,
    s.calibration
FROM assignment2 s
LEFT JOIN paced g USING (contact_id)
LEFT JOIN overall o USING (contact_id)
LEFT JOIN summer w USING (contact_id)
LEFT JOIN june j USING (contact_id)
LEFT JOIN sent a USING (contact_id)
LEFT JOIN titles t USING (contact_id)
"""
