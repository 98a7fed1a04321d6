import os
import tempfile

import duckdb
import pytest

from donorcast.plans import features, quality
from donorcast.sources.schemas import SchemaMismatch


def _copy_tables(src: str, changes: dict[str, str]) -> str:
    """A folder of the four tables, some replaced by a DuckDB statement over the originals.

    The altered tables (a dropped column, a changed type, repeated keys) are
    made up for the test to exercise the failure paths.
    """
    out = tempfile.mkdtemp(prefix="tables-")
    con = duckdb.connect()
    for t in ["contacts", "assignment2", "acts", "actions"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    for t in ["contacts", "assignment2", "acts", "actions"]:
        sql = changes.get(t, f"SELECT * FROM {t}")
        con.execute(f"COPY ({sql}) TO '{os.path.join(out, t + '.parquet')}' (FORMAT PARQUET)")
    return out


def test_schema_mismatch_fails(spark, small_dir):
    folder = _copy_tables(small_dir, {"acts": "SELECT * EXCLUDE (channel_id) FROM acts"})
    with pytest.raises(SchemaMismatch):
        features.recency_features(spark, folder)


def test_type_mismatch_fails(spark, small_dir):
    folder = _copy_tables(small_dir, {"assignment2": "SELECT contact_id, CAST(calibration AS BIGINT) AS calibration, donation, amount FROM assignment2"})
    with pytest.raises(SchemaMismatch):
        features.calibration_feature_table(spark, folder)


def test_repeated_spine_key_fails_the_features(spark, small_dir):
    folder = _copy_tables(small_dir, {"assignment2": "SELECT * FROM assignment2 UNION ALL (SELECT * FROM assignment2 LIMIT 1)"})
    with pytest.raises(Exception, match="repeats"):
        features.gift_cadence(spark, folder).collect()


def test_validation_quarantines_then_fails_on_repeated_keys(spark, small_dir):
    folder = _copy_tables(small_dir, {"contacts": "SELECT * FROM contacts UNION ALL (SELECT * FROM contacts LIMIT 2)"})
    out = tempfile.mkdtemp(prefix="validation-")
    with pytest.raises(quality.RepeatedKeyError):
        quality.input_validation(spark, folder, out_dir=out)
    quarantine = [n for n in os.listdir(os.path.join(out, "quarantine")) if n.startswith("v-")]
    assert quarantine
    rows = spark.read.parquet(os.path.join(out, "quarantine", quarantine[0]))
    assert rows.where("table_name = 'contacts' AND rule = 'repeated_key'").count() == 4
