"""A hand-worked case of six made-up contacts, with every feature worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from donorcast.plans import features
from donorcast.sources.schemas import ACTIONS, ACTS, ASSIGNMENT, CONTACTS


def _d(s):
    return dt.date.fromisoformat(s)


def _ts(s):
    return dt.datetime.fromisoformat(s + " 12:00:00")


SPINE = [(1, 1, 1, Decimal("50.00")), (2, 1, 0, None), (3, 1, 0, None), (4, 0, None, None), (5, 0, None, None), (6, 0, None, None)]
CONTACT_ROWS = [(1, "MR"), (2, "MME"), (3, None), (4, "MMME"), (5, "ME")]
ACT_ROWS = [
    (1, "2016-06-25", "DO", "20"), (1, "2017-06-25", "DO", "40"), (1, "2018-01-10", "PA", "60"),
    (2, "2017-06-25", "DO", "15"), (4, "2018-05-05", "PA", "10"), (4, "2018-06-05", "PA", "10"),
    (5, "2016-06-25", "DO", "8"), (5, "2017-06-25", "DO", None), (6, "2017-06-10", "DO", "0"),
    (6, "2017-06-25", "DO", "12"), (99, "2017-06-25", "DO", "5"),
]
ACTION_ROWS = [(1, "2014-06-01"), (1, "2016-06-01"), (1, "2017-05-15"), (1, "2017-11-01"), (3, "2018-05-01"), (4, "2018-05-01")]

EXPECTED = {
    "final_amount": [50, 0, 0, 0, 0, 0],
    "will_donate": [1, 0, 0, 0, 0, 0],
    "years_since_latest_donation": [1, 1, 0, 0, 1, 1],
    "years_since_first_donation_ever": [2, 1, 0, 0, 2, 380 / 365],
    "average_do_amount": [30, 15, 0, 0, 8, 6],
    "num_donations": [2, 1, 0, 0, 1, 2],
    "num_solicitations": [4, 0, 1, 1, 0, 0],
    "conversion_rate": [0.5, 0, 0, 0, 0, 0],
    "pa_donor": [1, 0, 0, 1, 0, 0],
    "time_todonate_ratio": [2, 0, 0, 0, 1, 730 / 15],
    "consistency": [0.5, 0, 0, 0, 1, 15 / 730],
    "max_do_donation": [40, 15, 0, 0, 8, 12],
    "max_overall_donation": [60, 15, 0, 10, 8, 12],
    "avg_overall_amount": [40, 15, 0, 10, 8, 6],
    "max_summer_donation": [40, 15, 0, 10, 8, 12],
    "avg_summer_donations": [30, 15, 0, 10, 8, 6],
    "num_summer_donations": [2, 1, 0, 2, 2, 2],
    "may_june_conversion": [1, 0, 0, 2, 0, 0],
    "is_female": [0, 1, 0, 0, 0, 0],
    "is_male": [1, 0, 0, 0, 0, 0],
    "is_gender_unknown": [0, 0, 1, 0, 0, 0],
    "is_couple": [0, 0, 0, 1, 0, 0],
    "donated_june16": [1, 0, 0, 0, 1, 0],
    "donated_june17": [1, 1, 0, 0, 0, 1],
}


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="handworked-")
    spark.createDataFrame(SPINE, ASSIGNMENT).write.parquet(f"{out}/assignment2.parquet")
    spark.createDataFrame([(i, p, None, None, None) for i, p in CONTACT_ROWS], CONTACTS).write.parquet(
        f"{out}/contacts.parquet"
    )
    acts = [
        (100 + n, c, Decimal(a) if a is not None else None, _d(d), t, None, None, None, _ts(d))
        for n, (c, d, t, a) in enumerate(ACT_ROWS)
    ]
    spark.createDataFrame(acts, ACTS).write.parquet(f"{out}/acts.parquet")
    actions = [(500 + n, c, None, None, _d(d), _ts(d)) for n, (c, d) in enumerate(ACTION_ROWS)]
    spark.createDataFrame(actions, ACTIONS).write.parquet(f"{out}/actions.parquet")
    return out


def test_handworked_features(spark, folder):
    rows = {r["contact_id"]: r for r in features.feature_snapshot(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    for column, values in EXPECTED.items():
        for cid, want in zip(range(1, 7), values):
            assert rows[cid][column] == pytest.approx(want, rel=1e-12, abs=1e-12), (column, cid)
