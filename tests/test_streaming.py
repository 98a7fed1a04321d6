import datetime
import os
import tempfile
from decimal import Decimal

import duckdb

from donorcast.config import DEFAULT_PARAMS
from donorcast.operators.curation import distinct_actions, latest_acts
from donorcast.operators.features import feature_table
from donorcast.sources.tables import CampaignTables, read_table
from donorcast.streaming import jobs
from helpers import assert_same_rows, compare_sql

_LATEST = "(SELECT * FROM acts QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1)"
CONTACT_GIVING_SQL = f"""
SELECT contact_id, count(*) AS acts,
       count(*) FILTER (WHERE upper(trim(act_type_id)) = 'DO' AND amount IS NOT NULL) AS gifts,
       sum(amount) FILTER (WHERE upper(trim(act_type_id)) = 'DO') AS gift_total, max(act_date) AS last_act_date
FROM {_LATEST} GROUP BY contact_id
"""
DAILY_GIVING_SQL = f"""
SELECT act_date, CASE WHEN upper(trim(act_type_id)) IN ('DO', 'PA') THEN upper(trim(act_type_id)) ELSE 'OTHER' END AS act_type,
       count(*) AS acts, sum(amount) AS total_amount, count(DISTINCT contact_id) AS contacts
FROM {_LATEST} GROUP BY 1, 2
"""


def _landing(src: str, parts: int, upto: int | None = None, into: str | None = None) -> str:
    """Feed files of acts and actions cut by loaded_at, as a delivery process would drop them."""
    out = into or tempfile.mkdtemp(prefix="feed-")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ["acts", "actions"]:
        for i in range(parts if upto is None else upto):
            path = os.path.join(out, f"{table}-{i:03d}.parquet")
            if os.path.exists(path):
                continue
            con.execute(
                f"COPY (SELECT * EXCLUDE (b) FROM (SELECT *, ntile({parts}) OVER (ORDER BY loaded_at, id) - 1 AS b "
                f"FROM read_parquet('{src}/{table}.parquet')) WHERE b = {i}) TO '{path}' (FORMAT PARQUET)"
            )
    return out


def _expected_acts(spark, src):
    return latest_acts(read_table(spark, src, "acts")).toPandas()


def test_acts_ingest_is_batch_and_restart_independent(spark, odd_dir):
    expected = _expected_acts(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="stream-")
    feed = _landing(odd_dir, 4, upto=2)
    jobs.ingest_acts(spark, feed, out, max_files_per_trigger=1)
    _landing(odd_dir, 4, into=feed)  # the rest arrives; the job restarts from its checkpoint
    got = jobs.ingest_acts(spark, feed, out, max_files_per_trigger=1)
    assert_same_rows(got, expected, ["id"])
    one_batch = jobs.ingest_acts(spark, odd_dir, tempfile.mkdtemp(prefix="stream-"))
    assert_same_rows(one_batch, expected, ["id"])


def test_actions_ingest_matches_dedup(spark, odd_dir):
    expected = distinct_actions(read_table(spark, odd_dir, "actions")).toPandas()
    feed = _landing(odd_dir, 3)
    got = jobs.ingest_actions(spark, feed, tempfile.mkdtemp(prefix="stream-"), max_files_per_trigger=1)
    assert_same_rows(got, expected, ["id"])


def test_contact_and_daily_totals(spark, odd_dir):
    feed = _landing(odd_dir, 3)
    got = jobs.stream_contact_giving(spark, feed, tempfile.mkdtemp(prefix="stream-"), max_files_per_trigger=1)
    compare_sql(got, odd_dir, CONTACT_GIVING_SQL, ["contact_id"])
    got = jobs.stream_daily_giving(spark, feed, tempfile.mkdtemp(prefix="stream-"), max_files_per_trigger=1)
    compare_sql(got, odd_dir, DAILY_GIVING_SQL, ["act_date", "act_type"])


def test_late_rows(spark, odd_dir):
    feed = _landing(odd_dir, 2)
    got = jobs.flag_late_rows(spark, feed, tempfile.mkdtemp(prefix="stream-"), max_files_per_trigger=1)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(
        f"""
        SELECT DISTINCT * FROM (
          SELECT 'acts' AS table_name, id, loaded_at, contact_id, act_date AS row_date,
                 CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(act_date AS TIMESTAMPTZ))) / 86400000000.0) AS INTEGER) AS lateness_days
          FROM read_parquet('{odd_dir}/acts.parquet')
          UNION ALL
          SELECT 'actions', id, loaded_at, contact_id, action_date,
                 CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(action_date AS TIMESTAMPTZ))) / 86400000000.0) AS INTEGER)
          FROM read_parquet('{odd_dir}/actions.parquet') WHERE action_date IS NOT NULL
        ) WHERE lateness_days > 30
        """
    ).df()
    assert_same_rows(got, want, ["table_name", "id", "loaded_at"])


def test_feature_snapshot_stream_equals_batch(spark, odd_dir):
    feed = _landing(odd_dir, 3)
    got = jobs.stream_feature_snapshot(spark, feed, odd_dir, tempfile.mkdtemp(prefix="stream-"), max_files_per_trigger=1)
    tables = CampaignTables.load(spark, odd_dir)
    want = feature_table(tables, DEFAULT_PARAMS, with_calibration=True)
    assert_same_rows(got, want.toPandas(), ["contact_id"])


def test_corrections_adjust_totals(spark, tmp_path):
    """Made-up payments: a corrected amount, one moved to another contact and day, and one that loses its amount."""
    kinds = "id long, contact_id long, amount decimal(12,2), act_date date, act_type_id string, loaded_at timestamp"
    day = datetime.date(2018, 1, 1)
    late = day + datetime.timedelta(days=9)
    batches = [
        [(1, 7, 10, day, "DO", 1), (2, 7, 20, late, "DO", 1), (3, 8, 5, day, "PA", 1), (4, 9, 8, day, "DO", 1)],
        [(1, 7, 12, day, "DO", 2), (2, 8, 20, day, "DO", 2), (4, 9, None, day, "DO", 2), (3, 8, 99, day, "PA", 0)],
    ]
    feed = tmp_path / "feed"
    for number, rows in enumerate(batches):
        rows = [(i, c, a and Decimal(a), d, t, datetime.datetime(2018, 2, 1 + at)) for i, c, a, d, t, at in rows]
        made = spark.createDataFrame(rows, kinds).selectExpr("*", *(f"cast(null AS string) AS {c}" for c in ("campaign_id", "payment_method_id", "channel_id")))
        made.coalesce(1).write.parquet(str(feed / f"acts-{number}.parquet"))
        contacts = jobs.stream_contact_giving(spark, str(feed), str(tmp_path / "contacts"))
        days = jobs.stream_daily_giving(spark, str(feed), str(tmp_path / "days"))
    assert sorted(map(tuple, contacts.collect())) == [(7, 1, 1, 12, day), (8, 2, 1, 20, day), (9, 1, 0, None, day)]
    assert sorted(map(tuple, days.collect())) == [(day, "DO", 3, 32, 3), (day, "PA", 1, 5, 1)]
