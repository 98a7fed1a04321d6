"""Tables kept by appended changes."""

import pytest
from pyspark.sql import types as T

from donorcast.sources.changes import ChangeTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.StringType())])


@pytest.fixture
def table(spark, tmp_path):
    return ChangeTable(spark, str(tmp_path / "t"), SCHEMA, ["id"])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_changes_replace_add_and_remove(spark, table):
    assert _rows(table.read()) == []
    table.write(spark.createDataFrame([(i, "a") for i in range(100)], SCHEMA), 0)
    table.write(spark.createDataFrame([(1, "b"), (200, "b")], SCHEMA), 1, gone=spark.createDataFrame([(2,)], "id bigint"))
    want = sorted([(i, "a") for i in range(100) if i not in (1, 2)] + [(1, "b"), (200, "b")])
    assert _rows(table.read()) == want
    assert _rows(table.read(before=1)) == [(i, "a") for i in range(100)]
    # A small batch writes as many rows as it changes.
    assert _rows(table.changes(1)) == [(1, "b"), (200, "b")]
    assert table._load([table._committed()[-1][2]]).count() == 3

    table.write(spark.createDataFrame([(1, "replayed")], SCHEMA), 1)  # a replayed batch changes nothing
    assert _rows(table.read()) == want
    table.compact()
    assert _rows(table.read()) == want
    assert table.next_batch() == 2
    table.write(spark.createDataFrame([(2, "c")], SCHEMA), 2)
    assert _rows(table.read()) == sorted([*want, (2, "c")])


def test_a_condition_marks_the_rows_that_are_gone(spark, table):
    assert table.is_new(0)
    table.write(spark.createDataFrame([(1, "a"), (2, "a")], SCHEMA), 0)
    assert table.is_new(0) and not table.is_new(1)
    from_batch = spark.createDataFrame([(1, "b"), (2, "none")], SCHEMA)
    table.write(from_batch, 1, gone=from_batch["value"] == "none")
    assert _rows(table.read()) == [(1, "b")]
    assert _rows(table.changed_keys(1)) == [(1,), (2,)]
