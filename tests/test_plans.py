from donorcast.config import DEFAULT_PARAMS
from donorcast.operators.features import feature_table
from donorcast.sources.tables import CampaignTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_scans_each_fact_table_once(spark, small_dir):
    plan = _plan(feature_table(CampaignTables.load(spark, small_dir), DEFAULT_PARAMS, cohort=1))
    assert plan.count("/acts.parquet") == 1
    assert plan.count("/actions.parquet") == 1
    assert plan.count("FileScan") == 4
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # Only the columns the features need are read from the payment feed.
    assert "payment_method_id" not in plan and "channel_id" not in plan
