"""Streaming jobs over the payment and solicitation feeds.

Feeds are folders of Parquet files that the delivery process adds to; each
job reads its feed with Structured Streaming, keeps its state in a checkpoint
folder and can be stopped and restarted at any time without losing or
double-applying rows:

* Every job applies its micro-batches with ``foreachBatch`` to a
  ``ChangeTable``: a batch writes only the rows that it adds or replaces, a
  replayed batch is a no-op, and seen keys are looked up in the table itself,
  so no state grows in memory.
* Giving totals follow from sums by contact and day, which a batch adjusts
  by the payments it adds and the versions it supersedes.
* Feature rows are recomputed only for the spine contacts that a batch touches.

``*_stream_ingest``-style entry points take the folder holding the feed
files; the feed of a table ``acts`` is every file, or folder of part files,
named ``acts*.parquet``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_PARAMS, CampaignParams
from ..functions.columns import norm_code
from ..operators.curation import changed_acts, unseen_rows
from ..operators.features import FEATURE_COLUMNS, feature_table
from ..sources.changes import ChangeTable
from ..sources.schemas import ACTIONS, ACTS, MONEY_SUM, TABLE_SCHEMAS
from ..sources.storage import input_workspace, matching_paths
from ..sources.tables import CampaignTables, read_table, suit_session


def read_feed(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed of ``table`` in ``folder`` as a stream, with the declared schema."""
    feed = f"{folder.rstrip('/')}/{table}*.parquet"
    if not matching_paths(spark, feed):
        raise FileNotFoundError(f"no feed matches {feed}")
    suit_session(spark, feed)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(feed)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _append_unseen(stream: DataFrame, out_dir: str, name: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Append the stream's rows to a table, each key once."""
    table = ChangeTable(stream.sparkSession, f"{out_dir}/{name}", schema, keys)

    def append(batch: DataFrame, batch_id: int) -> None:
        table.write(unseen_rows(table.read(before=batch_id), batch, keys), batch_id)

    _run(stream.writeStream.foreachBatch(append), f"{out_dir}/_checkpoint")
    return table.read()


# -- payments: upsert by id ------------------------------------------------------


def ingest_acts(
    spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the curated payments table current: one row per id, latest ``loaded_at``."""
    curated = ChangeTable(spark, f"{out_dir}/curated", ACTS, ["id"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        curated.write(changed_acts(curated.read(before=batch_id), batch), batch_id)

    stream = read_feed(spark, feed_dir, "acts", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(upsert), f"{out_dir}/_checkpoint")
    return curated.read()


def acts_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming upsert of the payment feed into the curated payments table."""
    return ingest_acts(spark, data_dir, input_workspace(spark, "acts_stream_ingest", data_dir, ["acts"]))


# -- solicitations: insert new ids ----------------------------------------------


def ingest_actions(
    spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each new solicitation id once; copies are dropped however late."""
    return _append_unseen(read_feed(spark, feed_dir, "actions", max_files_per_trigger), out_dir, "curated", ACTIONS, ["id"])


def actions_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming de-duplicated append of the solicitation feed."""
    return ingest_actions(spark, data_dir, input_workspace(spark, "actions_stream_ingest", data_dir, ["actions"]))


# -- late rows ---------------------------------------------------------------------

LATE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("contact_id", T.LongType()),
        T.StructField("row_date", T.DateType()),
        T.StructField("lateness_days", T.IntegerType()),
    ]
)


def _lateness(df: DataFrame, table: str, date_col: str) -> DataFrame:
    micros_per_day = 86_400_000_000
    late = F.floor(
        (F.unix_micros("loaded_at") - F.unix_date(date_col).cast("long") * F.lit(micros_per_day))
        / F.lit(float(micros_per_day))
    ).cast("int")
    return df.select(
        F.lit(table).alias("table_name"), "id", "loaded_at", "contact_id",
        F.col(date_col).alias("row_date"), late.alias("lateness_days"),
    )


def flag_late_rows(
    spark: SparkSession, feed_dir: str, out_dir: str, threshold_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Write payments and solicitations loaded more than ``threshold_days`` after their date."""
    acts = _lateness(read_feed(spark, feed_dir, "acts", max_files_per_trigger), "acts", "act_date")
    actions = _lateness(read_feed(spark, feed_dir, "actions", max_files_per_trigger), "actions", "action_date")
    late = acts.unionByName(actions).where(F.col("lateness_days") > F.lit(threshold_days))
    return _append_unseen(late, out_dir, "late_rows", LATE_SCHEMA, ["table_name", "id", "loaded_at"])


def late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side table of rows that reached the database more than 30 days late."""
    return flag_late_rows(spark, data_dir, input_workspace(spark, "late_rows_stream", data_dir, ["acts", "actions"]))


# -- per-contact and per-day totals ------------------------------------------------

GIVING_SCHEMA = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("acts", T.LongType()),
        T.StructField("gifts", T.LongType()),
        T.StructField("gift_total", MONEY_SUM),
        T.StructField("last_act_date", T.DateType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("act_date", T.DateType()),
        T.StructField("act_type", T.StringType()),
        T.StructField("acts", T.LongType()),
        T.StructField("total_amount", MONEY_SUM),
        T.StructField("contacts", T.LongType()),
    ]
)


# Payments of one contact, day and type: a history that corrections adjust without reading the payments again.
GIVING_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("act_date", T.DateType()),
        T.StructField("act_type", T.StringType()),
        T.StructField("acts", T.LongType()),
        T.StructField("priced", T.LongType()),
        T.StructField("total", MONEY_SUM),
    ]
)
_DAY_KEYS = ["contact_id", "act_date", "act_type"]


def _day_type(params: CampaignParams):
    typ = norm_code("act_type_id")
    return (
        F.when(typ == F.lit(params.gift_type), F.lit(params.gift_type))
        .when(typ == F.lit(params.recurring_type), F.lit(params.recurring_type))
        .otherwise(F.lit("OTHER"))
    )


def _summed(days: DataFrame) -> DataFrame:
    return days.groupBy(*_DAY_KEYS).agg(*(F.sum(c).cast(GIVING_DAYS_SCHEMA[c].dataType).alias(c) for c in ("acts", "priced", "total")))


def giving_days(added: DataFrame, removed: DataFrame, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """What payments add to each contact, day and type, less what removed payments take away."""
    signed = added.withColumn("acts", F.lit(1)).unionByName(removed.withColumn("acts", F.lit(-1)))
    known = F.col("amount").isNotNull()
    return _summed(signed.select(
        "contact_id", "act_date", _day_type(params).alias("act_type"), "acts",
        F.when(known, F.col("acts")).otherwise(0).alias("priced"), F.when(known, F.col("acts") * F.col("amount")).otherwise(0).alias("total"),
    ))


def contact_giving(days: DataFrame, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Per contact: clean payments, gifts with an amount, their total, last payment date."""
    gift = (F.col("act_type") == F.lit(params.gift_type)) & (F.col("priced") > 0)
    return days.groupBy("contact_id").agg(
        F.sum("acts").alias("acts"),
        F.coalesce(F.sum(F.when(gift, F.col("priced"))), F.lit(0)).alias("gifts"),
        F.sum(F.when(gift, F.col("total"))).cast(MONEY_SUM).alias("gift_total"),
        F.max("act_date").alias("last_act_date"),
    )


def daily_giving(days: DataFrame) -> DataFrame:
    """Per day and payment type (DO, PA or OTHER): payments, total, distinct payers."""
    return days.groupBy("act_date", "act_type").agg(
        F.sum("acts").alias("acts"),
        F.sum(F.when(F.col("priced") > 0, F.col("total"))).cast(MONEY_SUM).alias("total_amount"),
        F.count(F.lit(1)).alias("contacts"),
    )


def _stream_derived(
    spark: SparkSession, feed_dir: str, out_dir: str, schema: T.StructType, keys: list[str],
    derive, params: CampaignParams, max_files_per_trigger: int | None,
) -> DataFrame:
    """Curated payments, their sums by contact and day, and a table derived from these sums.

    Each micro-batch adds its payments to the sums and takes away the versions
    that they replace.  ``derive(days)`` then rebuilds the derived rows of the
    keys it touched, so a contact with a large share of all payments costs as
    many rows as there are days.
    """
    curated = ChangeTable(spark, f"{out_dir}/curated", ACTS, ["id"])
    days = ChangeTable(spark, f"{out_dir}/days", GIVING_DAYS_SCHEMA, _DAY_KEYS)
    derived = ChangeTable(spark, f"{out_dir}/table", schema, keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if derived.has_batch(batch_id):
            return
        before = curated.read(before=batch_id)
        curated.write(changed_acts(before, batch), batch_id)
        changed = curated.changes(batch_id)
        replaced = before.join(changed.select("id"), "id", "left_semi")
        change = giving_days(changed, replaced, params)
        if days.is_new(batch_id):
            days.write(change, batch_id)
            derived.write(derive(days.changes(batch_id)), batch_id)
            return
        earlier = days.read(before=batch_id).join(change.select(*_DAY_KEYS), _DAY_KEYS, "left_semi")
        days.write(_summed(earlier.unionByName(change)), batch_id, gone=F.col("acts") == 0)
        touched = days.changed_keys(batch_id).select(*keys).distinct()
        fresh = derive(days.read().join(touched, keys, "left_semi"))
        derived.write(fresh, batch_id, gone=touched.join(fresh.select(*keys), keys, "left_anti"))

    stream = read_feed(spark, feed_dir, "acts", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return derived.read()


def stream_contact_giving(
    spark: SparkSession, feed_dir: str, out_dir: str, params: CampaignParams = DEFAULT_PARAMS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-contact giving totals; corrections replace earlier versions."""
    return _stream_derived(
        spark, feed_dir, out_dir, GIVING_SCHEMA, ["contact_id"],
        lambda days: contact_giving(days, params), params, max_files_per_trigger,
    )


def contact_giving_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-contact giving totals kept current from the payment feed."""
    return stream_contact_giving(spark, data_dir, input_workspace(spark, "contact_giving_stream", data_dir, ["acts"]))


def stream_daily_giving(
    spark: SparkSession, feed_dir: str, out_dir: str, params: CampaignParams = DEFAULT_PARAMS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-day payment totals by type; late rows revise their own day."""
    return _stream_derived(
        spark, feed_dir, out_dir, DAILY_SCHEMA, ["act_date", "act_type"],
        daily_giving, params, max_files_per_trigger,
    )


def daily_giving_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day payment totals by type kept current from the payment feed."""
    return stream_daily_giving(spark, data_dir, input_workspace(spark, "daily_giving_stream", data_dir, ["acts"]))


# -- the feature table ----------------------------------------------------------------

_EVENT_COLUMNS = [
    ("kind", T.StringType()), ("id", T.LongType()), ("contact_id", T.LongType()),
    ("amount", ACTS["amount"].dataType), ("act_date", T.DateType()), ("act_type_id", T.StringType()),
    ("campaign_id", T.StringType()), ("payment_method_id", T.StringType()), ("channel_id", T.StringType()),
    ("message_id", T.StringType()), ("action_date", T.DateType()), ("loaded_at", T.TimestampType()),
]


def _as_events(df: DataFrame, kind: str) -> DataFrame:
    cols = set(df.columns)
    return df.select(
        *[
            (F.lit(kind) if name == "kind" else (F.col(name) if name in cols else F.lit(None))).cast(typ).alias(name)
            for name, typ in _EVENT_COLUMNS
        ]
    )


FEATURE_SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in [
        ("contact_id", T.LongType()), ("final_amount", T.DoubleType()), ("will_donate", T.IntegerType()),
        ("years_since_latest_donation", T.DoubleType()), ("years_since_first_donation_ever", T.DoubleType()),
        ("average_do_amount", T.DoubleType()), ("num_donations", T.LongType()), ("num_solicitations", T.LongType()),
        ("conversion_rate", T.DoubleType()), ("pa_donor", T.IntegerType()), ("time_todonate_ratio", T.DoubleType()),
        ("consistency", T.DoubleType()), ("max_do_donation", T.DoubleType()), ("max_overall_donation", T.DoubleType()),
        ("avg_overall_amount", T.DoubleType()), ("max_summer_donation", T.DoubleType()),
        ("avg_summer_donations", T.DoubleType()), ("num_summer_donations", T.LongType()),
        ("may_june_conversion", T.DoubleType()), ("is_female", T.IntegerType()), ("is_male", T.IntegerType()),
        ("is_gender_unknown", T.IntegerType()), ("is_couple", T.IntegerType()), ("donated_june16", T.IntegerType()),
        ("donated_june17", T.IntegerType()), ("calibration", T.IntegerType()),
    ]]
)


def stream_feature_snapshot(
    spark: SparkSession, feed_dir: str, spine_dir: str, out_dir: str,
    params: CampaignParams = DEFAULT_PARAMS, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the both-cohort feature table as payments and solicitations stream in.

    The two feeds are read as one stream of events.  Each micro-batch
    updates the curated payments (upsert) and solicitations (new ids), then
    rebuilds the feature rows of the spine contacts it touches.  The first
    batch builds every spine row, so contacts without history are present.
    """
    contacts = read_table(spark, spine_dir, "contacts")
    assignment = read_table(spark, spine_dir, "assignment2")
    acts_store = ChangeTable(spark, f"{out_dir}/curated_acts", ACTS, ["id"])
    actions_store = ChangeTable(spark, f"{out_dir}/curated_actions", ACTIONS, ["id"])
    table = ChangeTable(spark, f"{out_dir}/features", FEATURE_SNAPSHOT_SCHEMA, ["contact_id"])
    acts_cols = [f.name for f in ACTS.fields]
    actions_cols = [f.name for f in ACTIONS.fields]

    def apply(events: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        acts_batch = events.where(F.col("kind") == "acts").select(*acts_cols)
        actions_batch = events.where(F.col("kind") == "actions").select(*actions_cols)
        acts_before = acts_store.read(before=batch_id)
        acts_store.write(changed_acts(acts_before, acts_batch), batch_id)
        actions_store.write(unseen_rows(actions_store.read(before=batch_id), actions_batch, ["id"]), batch_id)
        acts_now, actions_now = acts_store.read(), actions_store.read()
        first = table.read(before=batch_id).limit(1).count() == 0
        if first:
            tables = CampaignTables(contacts, assignment, acts_now, actions_now)
            fresh = feature_table(tables, params, cohort=None, with_calibration=True)
            table.write(fresh, batch_id)
        else:
            changed = acts_store.changes(batch_id)
            replaced = acts_before.join(changed.select("id"), "id", "left_semi")
            sources = [changed, replaced, actions_store.changes(batch_id)]
            touched = reduce(DataFrame.unionByName, [rows.select("contact_id") for rows in sources])
            touched = assignment.select("contact_id").join(touched, "contact_id", "left_semi")  # so no history is read for others
            tables = CampaignTables(
                contacts,
                assignment.join(touched, "contact_id", "left_semi"),
                acts_now.join(touched, "contact_id", "left_semi"),
                actions_now.join(touched, "contact_id", "left_semi"),
            )
            fresh = feature_table(tables, params, cohort=None, with_calibration=True)
            table.write(fresh, batch_id)

    acts = _as_events(read_feed(spark, feed_dir, "acts", max_files_per_trigger), "acts")
    actions = _as_events(read_feed(spark, feed_dir, "actions", max_files_per_trigger), "actions")
    _run(acts.unionByName(actions).writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return table.read().select(*FEATURE_COLUMNS, "calibration")


def feature_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The both-cohort feature table maintained from the two streaming feeds."""
    return stream_feature_snapshot(spark, data_dir, data_dir, input_workspace(spark, "feature_snapshot_stream", data_dir, ["acts", "actions", "contacts", "assignment2"]))
