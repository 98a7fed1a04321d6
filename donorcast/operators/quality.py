"""Data-quality checks and profiles of the raw campaign tables.

Rule checks flag every raw row with the rules it fails (an array of rule
names, exploded into one quarantine row per failure), so a table is checked
in one pass plus one shuffle on its id: copies and superseded versions are
found with windows over the id, and orphan references by joining the few ids
that have no contact.
Counts are taken from the quarantine rows, so the report and the quarantine
always agree.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import norm_code
from ..sources.schemas import MONEY_SUM

# Titles the contact table may carry (trimmed, upper-cased).
KNOWN_TITLES = ["MR", "MME", "MLLE", "MMME", "DR", "AU", "NA", "0"]
# Payment type codes the business knows.
KNOWN_ACT_TYPES = ["DO", "PA"]

# Rules checked per table, in report order.
RULES: dict[str, list[str]] = {
    "contacts": ["null_key", "repeated_key", "unknown_prefix"],
    "assignment2": ["null_key", "repeated_key", "bad_calibration", "outcome_in_scoring", "orphan_contact"],
    "acts": [
        "null_key", "repeated_row", "after_as_of", "orphan_contact", "superseded",
        "unknown_act_type", "null_amount", "non_positive_amount",
    ],
    "actions": ["null_key", "repeated_row", "after_as_of", "orphan_contact", "null_action_date"],
}


def _rules_array(rules: dict[str, Column]) -> Column:
    tagged = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*tagged), lambda x: x.isNotNull())


def _known_contact(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Adds ``_has_contact``: whether ``contact_id`` has a contacts row.

    The ids in use are reduced to the few without a contact before they meet
    the rows, so a contact with very many rows is not gathered in one task.
    """
    used = df.select("contact_id").where("contact_id IS NOT NULL").distinct()
    orphans = used.join(contacts.select(F.col("id").alias("contact_id")), "contact_id", "left_anti").withColumn("_orphan", F.lit(True))
    has = F.col("contact_id").isNotNull() & F.col("_orphan").isNull()
    return df.join(orphans, "contact_id", "left").withColumn("_has_contact", has).drop("_orphan")


def _repeat_flags(df: DataFrame, key: str) -> DataFrame:
    """Adds ``_copy`` (an exact copy of an earlier row) and ``_superseded``.

    One window partitioned by the id serves both flags.
    """
    cols = df.columns
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    row = F.struct(*[F.col(c) for c in cols])
    out = df.withColumn("_copy", F.coalesce(F.lag(row).over(w).eqNullSafe(row), F.lit(False)))
    if "loaded_at" in cols:
        latest = F.max("loaded_at").over(Window.partitionBy(key))
        out = out.withColumn("_superseded", F.col("loaded_at") < latest)
    return out


def _repeated_key(df: DataFrame, key: str) -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy(key)) > 1


def quarantine_rows(
    contacts: DataFrame, assignment: DataFrame, acts: DataFrame, actions: DataFrame, as_of: date
) -> DataFrame:
    """One row per (raw row, failed rule): table_name, rule, row (JSON)."""
    parts = []

    c = contacts.withColumn("_repeated", _repeated_key(contacts, "id"))
    title = norm_code("prefix_id")
    c_rules = {
        "null_key": F.col("id").isNull(),
        "repeated_key": F.col("id").isNotNull() & F.col("_repeated"),
        "unknown_prefix": F.col("prefix_id").isNotNull() & ~title.isin(KNOWN_TITLES),
    }
    parts.append(("contacts", c, c_rules))

    a = _known_contact(assignment, contacts)
    a = a.withColumn("_repeated", _repeated_key(a, "contact_id"))
    a_rules = {
        "null_key": F.col("contact_id").isNull(),
        "repeated_key": F.col("contact_id").isNotNull() & F.col("_repeated"),
        "bad_calibration": F.col("calibration").isNull() | ~F.col("calibration").isin(0, 1),
        "outcome_in_scoring": (F.col("calibration") == 0)
        & (F.col("donation").isNotNull() | F.col("amount").isNotNull()),
        "orphan_contact": F.col("contact_id").isNotNull() & ~F.col("_has_contact"),
    }
    parts.append(("assignment2", a, a_rules))

    p = _known_contact(_repeat_flags(acts, "id"), contacts)
    p_rules = {
        "null_key": F.col("id").isNull(),
        "repeated_row": F.col("_copy"),
        "after_as_of": F.col("act_date") > F.lit(as_of),
        "orphan_contact": ~F.col("_has_contact"),
        "superseded": F.col("_superseded"),
        "unknown_act_type": F.coalesce(~norm_code("act_type_id").isin(KNOWN_ACT_TYPES), F.lit(True)),
        "null_amount": F.col("amount").isNull(),
        "non_positive_amount": F.col("amount") <= F.lit(0),
    }
    parts.append(("acts", p, p_rules))

    s = _known_contact(_repeat_flags(actions, "id"), contacts)
    s_rules = {
        "null_key": F.col("id").isNull(),
        "repeated_row": F.col("_copy"),
        "after_as_of": F.col("action_date") > F.lit(as_of),
        "orphan_contact": ~F.col("_has_contact"),
        "null_action_date": F.col("action_date").isNull(),
    }
    parts.append(("actions", s, s_rules))

    out = None
    for name, df, rules in parts:
        raw_cols = {
            "contacts": contacts.columns, "assignment2": assignment.columns,
            "acts": acts.columns, "actions": actions.columns,
        }[name]
        flagged = df.select(
            _rules_array(rules).alias("_rules"),
            F.to_json(F.struct(*raw_cols)).alias("row"),
        )
        q = flagged.select(
            F.lit(name).alias("table_name"),
            F.explode("_rules").alias("rule"),
            "row",
        )
        out = q if out is None else out.unionByName(q)
    return out


def rule_counts(spark, quarantine: DataFrame) -> DataFrame:
    """Failing rows per listed (table_name, rule), 0 where none fail."""
    listed = spark.createDataFrame(
        [(t, r, i) for t, rules in RULES.items() for i, r in enumerate(rules)],
        "table_name string, rule string, _order int",
    )
    counts = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failing_rows"))
    return (
        listed.join(counts, ["table_name", "rule"], "left")
        .select("table_name", "rule", F.coalesce("failing_rows", F.lit(0)).cast("long").alias("failing_rows"))
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """rows, nulls and null share of every column, one aggregation per table."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
        ]
        wide = df.agg(*aggs)
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
        )
        long = wide.select(F.col("_rows").alias("rows"), F.explode(entries).alias("e")).select(
            F.lit(name).alias("table_name"),
            "e.column_name",
            "rows",
            "e.nulls",
            F.coalesce(F.try_divide(F.col("e.nulls").cast("double"), F.col("rows").cast("double")), F.lit(0.0)).alias(
                "null_share"
            ),
        )
        out = long if out is None else out.unionByName(long)
    return out


def act_code_profile(clean_acts: DataFrame) -> DataFrame:
    """Per raw payment type spelling: its normal form, whether known, rows and euros."""
    return clean_acts.groupBy(F.col("act_type_id").alias("raw_code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
    ).select(
        "raw_code",
        norm_code("raw_code").alias("normalized"),
        F.coalesce(norm_code("raw_code").isin(KNOWN_ACT_TYPES), F.lit(False)).alias("recognized"),
        "rows",
        "total_amount",
    )


def orphan_references(contacts: DataFrame, named: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct contacts naming a contact without a contacts row.

    Each table is first reduced to (contact_id, rows) with partial
    aggregation, so hot contacts never reach the join as many rows.
    """
    ids = contacts.select(F.col("id").alias("contact_id")).distinct().withColumn("_known", F.lit(True))
    out = None
    for name, df in named.items():
        per_contact = df.groupBy("contact_id").agg(F.count(F.lit(1)).alias("_rows"))
        joined = per_contact.join(ids, "contact_id", "left")
        orphan = F.col("_known").isNull()
        agg = joined.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_contacts"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("_all"),
        ).select(
            F.lit(name).alias("table_name"),
            "orphan_rows",
            "orphan_contacts",
            F.coalesce(F.try_divide(F.col("orphan_rows").cast("double"), F.col("_all").cast("double")), F.lit(0.0)).alias(
                "share"
            ),
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def future_dated(named: dict[str, tuple[DataFrame, str]], as_of: date) -> DataFrame:
    """Rows dated after the as-of date, the contacts they name, the latest date."""
    out = None
    for name, (df, date_col) in named.items():
        late = df.where(F.col(date_col) > F.lit(as_of))
        agg = late.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("contact_id").alias("contacts"),
            F.max(date_col).alias("latest_date"),
        ).select(F.lit(name).alias("table_name"), "rows", "contacts", "latest_date")
        out = agg if out is None else out.unionByName(agg)
    return out


def cohort_summary(assignment: DataFrame, contacts: DataFrame) -> DataFrame:
    """Size, contact coverage and known outcomes of each spine cohort."""
    known = _known_contact(assignment, contacts)
    d = F.col("donation")
    return known.groupBy("calibration").agg(
        F.count(F.lit(1)).alias("spine_rows"),
        F.count_if(F.col("_has_contact")).alias("with_contact"),
        F.count_if(d == 1).alias("responders"),
        F.count_if(d == 0).alias("non_responders"),
        F.count_if(d.isNull()).alias("unknown"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.try_divide(
            F.sum(F.when(d == 1, F.col("amount"))).cast("double"),
            F.count(F.when(d == 1, F.col("amount"))).cast("double"),
        ).alias("mean_gift"),
    )


def campaign_activity(clean_actions: DataFrame, clean_acts: DataFrame) -> DataFrame:
    """Per campaign code: solicitations, recipients, gifts, givers, revenue."""
    sent = clean_actions.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("solicitations"),
        F.count_distinct("contact_id").alias("recipients"),
    )
    given = clean_acts.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count_distinct("contact_id").alias("givers"),
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
    )
    return sent.join(given, "campaign_id", "full").select(
        "campaign_id",
        F.coalesce("solicitations", F.lit(0)).cast("long").alias("solicitations"),
        F.coalesce("recipients", F.lit(0)).cast("long").alias("recipients"),
        F.coalesce("gifts", F.lit(0)).cast("long").alias("gifts"),
        F.coalesce("givers", F.lit(0)).cast("long").alias("givers"),
        "revenue",
    )


def monthly_contact_giving(clean_acts: DataFrame, gift_type: str = "DO", recurring_type: str = "PA") -> DataFrame:
    """Per payer and calendar month: payments by type, total and largest amount."""
    typ = norm_code("act_type_id")
    return clean_acts.groupBy(
        "contact_id",
        F.year("act_date").alias("year"),
        F.month("act_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("acts"),
        F.count_if(typ == F.lit(gift_type)).alias("do_acts"),
        F.count_if(typ == F.lit(recurring_type)).alias("pa_acts"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def feature_drift(snapshot: DataFrame, features: list[str]) -> DataFrame:
    """mean, population stddev, min, max and zero share per (feature, cohort).

    One aggregation grouped by cohort computes all statistics of all
    features; the wide row is then unpivoted.
    """
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [
            F.avg(x).alias(f"m{i}"),
            F.stddev_pop(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.avg(F.when(x == 0.0, 1.0).otherwise(0.0)).alias(f"z{i}"),
        ]
    wide = snapshot.groupBy("calibration").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
                F.col(f"z{i}").alias("zero_share"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(F.col("calibration").cast("int").alias("calibration"), F.explode(entries).alias("e")).select(
        "e.feature", "calibration", "e.mean", "e.stddev", "e.min_value", "e.max_value", "e.zero_share"
    )
