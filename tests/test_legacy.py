from datetime import date, datetime
from decimal import Decimal

import pytest

from donorcast.config import DEFAULT_PARAMS
from donorcast.operators.legacy import LEGACY_COLUMNS, legacy_feature_table
from donorcast.plans.features import LEGACY_FEATURES_SQL, legacy_features
from donorcast.sources.tables import CampaignTables
from helpers import compare_sql


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_every_column_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = legacy_features(spark, data_dir)
    assert df.columns == LEGACY_COLUMNS
    compare_sql(df, data_dir, LEGACY_FEATURES_SQL, ["contact_id"], rel=1e-12, abs_tol=1e-12)


def test_june_flag_takes_the_first_row_of_the_month(spark, small_dir):
    """Contact 1's first row of June 2017 has an amount, contact 2's has none, contact 3's is a zero."""
    given = CampaignTables.load(spark, small_dir)
    payments = [
        (2, 1, Decimal("0.00"), 2), (1, 1, Decimal("5.00"), 20), (3, 2, None, 1),
        (4, 2, Decimal("3.00"), 5), (5, 3, Decimal("0.00"), 9), (6, 3, Decimal("8.00"), 1),
    ]
    columns = given.acts.columns
    rows = []
    for key, contact, amount, day in payments:
        row = dict.fromkeys(columns) | {"id": key, "contact_id": contact, "amount": amount, "act_type_id": "DO"}
        rows.append(tuple((row | {"act_date": date(2017, 6, day), "loaded_at": datetime(2017, 7, 1)})[c] for c in columns))
    tables = CampaignTables(
        contacts=given.contacts.limit(0),
        assignment=spark.createDataFrame([(k, 1, 0, None) for k in (1, 2, 3)], given.assignment.schema),
        acts=spark.createDataFrame(rows, given.acts.schema),
        actions=given.actions.limit(0),
    )
    found = legacy_feature_table(tables, DEFAULT_PARAMS, cohort=1).select("contact_id", "donated_june17", "donated_june16")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0), (2, 0, 0), (3, 0, 0)]
