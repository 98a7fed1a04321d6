"""Data-quality, profiling and curation jobs over the raw campaign tables.

These jobs tell the data team what the feeds deliver before any feature is
trusted: rule violations with a quarantine of the failing rows, NULL
profiles, the spellings of payment codes, references to unknown contacts,
history dated after the campaign, the make-up of the spine, per-campaign
activity and per-month giving.  The merge jobs maintain the curated payment
and solicitation tables every other job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, CampaignParams
from ..operators import approx as approx_ops
from ..operators import quality as ops
from ..operators.curation import changed_acts, distinct_actions, latest_acts, unseen_rows
from ..operators.features import HISTORY_FEATURES, feature_table
from ..sources.changes import ChangeTable
from ..sources.schemas import ACTIONS, ACTS, TABLE_SCHEMAS
from ..sources.storage import input_workspace, publish_parquet, read_published, workspace
from ..sources.tables import CampaignTables
from .features import FEATURE_SNAPSHOT_SQL


class RepeatedKeyError(ValueError):
    """contacts or assignment2 repeats a key."""


def input_validation(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """Count the raw rows failing each rule; quarantine them; fail on repeated keys.

    The failing rows are written first, with their table and rule, so that a
    failed run still leaves the evidence behind.
    """
    t = CampaignTables.load(spark, data_dir)
    base = out_dir or workspace(spark, "input_validation", data_dir)
    quarantine = ops.quarantine_rows(t.contacts, t.assignment, t.acts, t.actions, params.as_of)
    publish_parquet(quarantine, f"{base}/quarantine")
    counts = ops.rule_counts(spark, read_published(spark, f"{base}/quarantine"))
    repeated = [
        (r["table_name"], r["failing_rows"])
        for r in counts.where(F.col("rule") == "repeated_key").collect()
        if r["failing_rows"] > 0
    ]
    if repeated:
        raise RepeatedKeyError(f"repeated keys (table, rows): {repeated}")
    return counts


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every column of the four raw tables."""
    t = CampaignTables.load(spark, data_dir)
    return ops.null_profile(
        {"contacts": t.contacts, "assignment2": t.assignment, "acts": t.acts, "actions": t.actions}
    )


def act_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw payment type spelling normalises, and what it carries."""
    t = CampaignTables.load(spark, data_dir)
    return ops.act_code_profile(latest_acts(t.acts))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine, payment and solicitation rows naming a contact without a record."""
    t = CampaignTables.load(spark, data_dir)
    return ops.orphan_references(
        t.contacts,
        {
            "assignment2": t.assignment,
            "acts": latest_acts(t.acts),
            "actions": distinct_actions(t.actions),
        },
    )


def future_dated_history(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Payments and solicitations dated after the as-of date (kept by the features)."""
    t = CampaignTables.load(spark, data_dir)
    return ops.future_dated(
        {
            "acts": (latest_acts(t.acts), "act_date"),
            "actions": (distinct_actions(t.actions), "action_date"),
        },
        params.as_of,
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: spine size, contact-record coverage and known outcomes."""
    t = CampaignTables.load(spark, data_dir)
    return ops.cohort_summary(t.assignment, t.contacts)


def campaign_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign code: solicitations, recipients, gifts, givers, revenue."""
    t = CampaignTables.load(spark, data_dir)
    return ops.campaign_activity(distinct_actions(t.actions), latest_acts(t.acts))


def monthly_contact_giving(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Per payer and calendar month: payments by type and their amounts."""
    t = CampaignTables.load(spark, data_dir)
    return ops.monthly_contact_giving(latest_acts(t.acts), params.gift_type, params.recurring_type)


def feature_drift_summary(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Distribution of each feature in the training versus the scoring cohort."""
    t = CampaignTables.load(spark, data_dir)
    snapshot = feature_table(t, params, cohort=None, with_calibration=True)
    return ops.feature_drift(snapshot, HISTORY_FEATURES)


def merge_feed(
    spark: SparkSession, batch: DataFrame, base: str, kind: str
) -> DataFrame:
    """Apply a feed batch to the curated table stored under ``base``.

    ``kind`` is ``acts`` (upsert by id, latest ``loaded_at`` wins) or
    ``actions`` (insert ids not yet stored).  Only changed rows are written;
    re-applying a batch changes nothing.
    """
    table = ChangeTable(spark, base, ACTS if kind == "acts" else ACTIONS, ["id"])
    stored = table.read()
    changed = changed_acts(stored, batch) if kind == "acts" else unseen_rows(stored, batch, ["id"])
    table.write(changed, table.next_batch())
    return table.read()


def acts_version_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the payment feed into the curated payments table (one row per id)."""
    t = CampaignTables.load(spark, data_dir)
    base = out_dir or input_workspace(spark, "curated_acts", data_dir, ["acts"])
    return merge_feed(spark, t.acts, base, "acts")


def actions_dedup_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new solicitation ids of the feed into the curated solicitations table."""
    t = CampaignTables.load(spark, data_dir)
    base = out_dir or input_workspace(spark, "curated_actions", data_dir, ["actions"])
    return merge_feed(spark, t.actions, base, "actions")


# DuckDB statements of the quality jobs, over the raw tables registered as
# views under their names.  Used by the tests as independent checks.
_LATEST_ACTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM acts
) WHERE rn = 1
"""
_DISTINCT_ACTIONS_SQL = "SELECT DISTINCT * FROM actions"

ACTS_VERSION_MERGE_SQL = _LATEST_ACTS_SQL
ACTIONS_DEDUP_MERGE_SQL = _DISTINCT_ACTIONS_SQL

INPUT_VALIDATION_SQL = """
WITH ids AS (SELECT DISTINCT id FROM contacts WHERE id IS NOT NULL),
counts AS (
    SELECT 'contacts' AS table_name, 'null_key' AS rule, 1 AS o, count(*) FILTER (WHERE id IS NULL) AS n FROM contacts
    UNION ALL SELECT 'contacts', 'repeated_key', 2, count(*) FROM contacts
        WHERE id IN (SELECT id FROM contacts GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'contacts', 'unknown_prefix', 3, count(*) FROM contacts
        WHERE prefix_id IS NOT NULL AND upper(trim(prefix_id)) NOT IN ('MR', 'MME', 'MLLE', 'MMME', 'DR', 'AU', 'NA', '0')
    UNION ALL SELECT 'assignment2', 'null_key', 1, count(*) FILTER (WHERE contact_id IS NULL) FROM assignment2
    UNION ALL SELECT 'assignment2', 'repeated_key', 2, count(*) FROM assignment2
        WHERE contact_id IN (SELECT contact_id FROM assignment2 GROUP BY contact_id HAVING count(*) > 1)
    UNION ALL SELECT 'assignment2', 'bad_calibration', 3, count(*) FROM assignment2
        WHERE calibration IS NULL OR calibration NOT IN (0, 1)
    UNION ALL SELECT 'assignment2', 'outcome_in_scoring', 4, count(*) FROM assignment2
        WHERE calibration = 0 AND (donation IS NOT NULL OR amount IS NOT NULL)
    UNION ALL SELECT 'assignment2', 'orphan_contact', 5, count(*) FROM assignment2 s
        WHERE s.contact_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = s.contact_id)
    UNION ALL SELECT 'acts', 'null_key', 1, count(*) FILTER (WHERE id IS NULL) FROM acts
    UNION ALL SELECT 'acts', 'repeated_row', 2, (SELECT count(*) FROM acts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM acts))
    UNION ALL SELECT 'acts', 'after_as_of', 3, count(*) FILTER (WHERE act_date > DATE '2018-06-25') FROM acts
    UNION ALL SELECT 'acts', 'orphan_contact', 4, count(*) FROM acts a
        WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = a.contact_id)
    UNION ALL SELECT 'acts', 'superseded', 5, count(*) FROM (
        SELECT loaded_at < max(loaded_at) OVER (PARTITION BY id) AS old FROM acts) WHERE old
    UNION ALL SELECT 'acts', 'unknown_act_type', 6, count(*) FROM acts
        WHERE act_type_id IS NULL OR upper(trim(act_type_id)) NOT IN ('DO', 'PA')
    UNION ALL SELECT 'acts', 'null_amount', 7, count(*) FILTER (WHERE amount IS NULL) FROM acts
    UNION ALL SELECT 'acts', 'non_positive_amount', 8, count(*) FILTER (WHERE amount <= 0) FROM acts
    UNION ALL SELECT 'actions', 'null_key', 1, count(*) FILTER (WHERE id IS NULL) FROM actions
    UNION ALL SELECT 'actions', 'repeated_row', 2,
        (SELECT count(*) FROM actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM actions))
    UNION ALL SELECT 'actions', 'after_as_of', 3, count(*) FILTER (WHERE action_date > DATE '2018-06-25') FROM actions
    UNION ALL SELECT 'actions', 'orphan_contact', 4, count(*) FROM actions a
        WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = a.contact_id)
    UNION ALL SELECT 'actions', 'null_action_date', 5, count(*) FILTER (WHERE action_date IS NULL) FROM actions
)
SELECT table_name, rule, CAST(n AS BIGINT) AS failing_rows FROM counts
"""


def _null_profile_sql() -> str:
    parts = []
    for table in ["contacts", "assignment2", "acts", "actions"]:
        for f in TABLE_SCHEMAS[table].fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
                f"coalesce(CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS DOUBLE) / nullif(count(*), 0), 0.0) "
                f"AS null_share FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

ACT_CODE_PROFILE_SQL = f"""
SELECT act_type_id AS raw_code, upper(trim(act_type_id)) AS normalized,
       coalesce(upper(trim(act_type_id)) IN ('DO', 'PA'), false) AS recognized,
       count(*) AS rows, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM ({_LATEST_ACTS_SQL}) GROUP BY act_type_id
"""

ORPHAN_REFERENCES_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM contacts),
t AS (
    SELECT 'assignment2' AS table_name, contact_id FROM assignment2
    UNION ALL SELECT 'acts', contact_id FROM ({_LATEST_ACTS_SQL})
    UNION ALL SELECT 'actions', contact_id FROM ({_DISTINCT_ACTIONS_SQL})
)
SELECT table_name,
       count(*) FILTER (WHERE ids.id IS NULL) AS orphan_rows,
       count(DISTINCT t.contact_id) FILTER (WHERE ids.id IS NULL) AS orphan_contacts,
       coalesce(CAST(count(*) FILTER (WHERE ids.id IS NULL) AS DOUBLE) / nullif(count(*), 0), 0.0) AS share
FROM t LEFT JOIN ids ON ids.id = t.contact_id
GROUP BY table_name
"""

FUTURE_DATED_HISTORY_SQL = f"""
SELECT 'acts' AS table_name, count(*) AS rows, count(DISTINCT contact_id) AS contacts, max(act_date) AS latest_date
FROM ({_LATEST_ACTS_SQL}) WHERE act_date > DATE '2018-06-25'
UNION ALL
SELECT 'actions', count(*), count(DISTINCT contact_id), max(action_date)
FROM ({_DISTINCT_ACTIONS_SQL}) WHERE action_date > DATE '2018-06-25'
"""

COHORT_SUMMARY_SQL = """
SELECT s.calibration, count(*) AS spine_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM contacts c WHERE c.id = s.contact_id)) AS with_contact,
       count(*) FILTER (WHERE donation = 1) AS responders,
       count(*) FILTER (WHERE donation = 0) AS non_responders,
       count(*) FILTER (WHERE donation IS NULL) AS unknown,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount,
       CAST(sum(amount) FILTER (WHERE donation = 1) AS DOUBLE)
           / nullif(count(amount) FILTER (WHERE donation = 1), 0) AS mean_gift
FROM assignment2 s GROUP BY s.calibration
"""

CAMPAIGN_ACTIVITY_SQL = f"""
WITH sent AS (
    SELECT campaign_id, count(*) AS solicitations, count(DISTINCT contact_id) AS recipients
    FROM ({_DISTINCT_ACTIONS_SQL}) WHERE campaign_id IS NOT NULL GROUP BY campaign_id
),
given AS (
    SELECT campaign_id, count(*) AS gifts, count(DISTINCT contact_id) AS givers,
           CAST(sum(amount) AS DECIMAL(22, 2)) AS revenue
    FROM ({_LATEST_ACTS_SQL}) WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT coalesce(sent.campaign_id, given.campaign_id) AS campaign_id,
       coalesce(solicitations, 0) AS solicitations, coalesce(recipients, 0) AS recipients,
       coalesce(gifts, 0) AS gifts, coalesce(givers, 0) AS givers, revenue
FROM sent FULL OUTER JOIN given ON sent.campaign_id = given.campaign_id
"""

MONTHLY_CONTACT_GIVING_SQL = f"""
SELECT contact_id, CAST(year(act_date) AS INTEGER) AS year, CAST(month(act_date) AS INTEGER) AS month,
       count(*) AS acts,
       count(*) FILTER (WHERE upper(trim(act_type_id)) = 'DO') AS do_acts,
       count(*) FILTER (WHERE upper(trim(act_type_id)) = 'PA') AS pa_acts,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount,
       max(amount) AS max_amount
FROM ({_LATEST_ACTS_SQL}) GROUP BY 1, 2, 3
"""


def _feature_drift_sql() -> str:
    parts = [
        f"SELECT '{f}' AS feature, calibration, avg(CAST({f} AS DOUBLE)) AS mean, "
        f"stddev_pop(CAST({f} AS DOUBLE)) AS stddev, CAST(min({f}) AS DOUBLE) AS min_value, "
        f"CAST(max({f}) AS DOUBLE) AS max_value, avg(CASE WHEN {f} = 0 THEN 1.0 ELSE 0.0 END) AS zero_share "
        f"FROM snapshot GROUP BY calibration"
        for f in HISTORY_FEATURES
    ]
    return f"WITH snapshot AS ({FEATURE_SNAPSHOT_SQL})\n" + "\nUNION ALL\n".join(parts)


FEATURE_DRIFT_SUMMARY_SQL = _feature_drift_sql()


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct recipients and givers per campaign code (sketches, not sets)."""
    t = CampaignTables.load(spark, data_dir)
    return approx_ops.campaign_reach(t.actions, t.acts)


def approx_gift_quantiles(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Estimated amount quantiles of one-off gifts and automatic deductions."""
    t = CampaignTables.load(spark, data_dir)
    return approx_ops.gift_quantiles(latest_acts(t.acts), [params.gift_type, params.recurring_type])
