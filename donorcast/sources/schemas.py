"""Declared schemas of the four campaign tables.

The campaign database is the source of truth for these layouts.  Reading a
table checks its Parquet schema against the declaration (names and types;
nullability is not enforced by Parquet writers and is ignored) and fails on
any difference, so that a changed feed stops the job instead of silently
changing the features.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

CONTACTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("prefix_id", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("town_clean", T.StringType()),
        T.StructField("code_geo", T.StringType()),
    ]
)

ASSIGNMENT = T.StructType(
    [
        T.StructField("contact_id", T.LongType(), False),
        T.StructField("calibration", T.IntegerType(), False),
        T.StructField("donation", T.IntegerType()),
        T.StructField("amount", MONEY),
    ]
)

ACTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("contact_id", T.LongType(), False),
        T.StructField("amount", MONEY),
        T.StructField("act_date", T.DateType(), False),
        T.StructField("act_type_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("payment_method_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

ACTIONS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("contact_id", T.LongType(), False),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("action_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "contacts": CONTACTS,
    "assignment2": ASSIGNMENT,
    "acts": ACTS,
    "actions": ACTIONS,
}

# Key column of each table (the first column).  contacts and assignment2
# must not repeat it; acts and actions repeat ids by design (re-deliveries
# and corrected versions).
TABLE_KEYS: dict[str, str] = {
    "contacts": "id",
    "assignment2": "contact_id",
    "acts": "id",
    "actions": "id",
}


class SchemaMismatch(ValueError):
    """A table's columns or types differ from the declared schema."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless names, order-insensitive, and types agree."""
    want = {f.name: f.dataType for f in declared.fields}
    got = {f.name: f.dataType for f in actual.fields}
    problems = []
    for col, typ in want.items():
        if col not in got:
            problems.append(f"missing column {col} {typ.simpleString()}")
        elif got[col] != typ:
            problems.append(
                f"column {col} is {got[col].simpleString()}, expected {typ.simpleString()}"
            )
    for col in got:
        if col not in want:
            problems.append(f"unexpected column {col}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
