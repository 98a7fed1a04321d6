import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from donorcast.config import DEFAULT_PARAMS
from donorcast.plans.campaign import STAGES, CampaignRun

# A shorter penalty path keeps the run quick; resumption does not depend on it.
PARAMS = replace(DEFAULT_PARAMS, n_lambda=20)


def _submission(run):
    return sorted(tuple(r) for r in run.spark.read.option("sep", "\t").csv(f"{run.submission()}/submission.tsv").collect())


def test_restart_gives_same_rows(spark, small_dir):
    whole = CampaignRun(spark, small_dir, PARAMS, tempfile.mkdtemp(prefix="camp-")).run()
    out = tempfile.mkdtemp(prefix="camp-")
    CampaignRun(spark, small_dir, PARAMS, out).run(until="amount")
    resumed = CampaignRun(spark, small_dir, PARAMS, out)
    assert resumed.completed() == STAGES[: STAGES.index("amount") + 1]
    resumed.run()
    assert resumed.completed() == STAGES
    assert _submission(whole) == _submission(resumed)


def test_run_laws(spark, small_dir):
    run = CampaignRun(spark, small_dir, PARAMS, tempfile.mkdtemp(prefix="camp-")).run()
    decisions = run.read("scoring", "decisions")
    scoring_rows = run.snapshot(0).count()
    assert decisions.count() == scoring_rows
    bad = decisions.where(
        (F.col("prob") < 0) | (F.col("prob") > 1) | (F.col("amount") <= 0)
        | (F.abs(F.col("score") - F.col("prob") * F.col("amount")) > 1e-12)
        | ((F.col("score") >= 2) != (F.col("solicit") == 1))
    )
    assert bad.count() == 0
    assert run.read("response", "coefficients").count() == 25
    assert run.read("amount", "coefficients").count() == 7
    curve = run.read("response", "cv_curve")
    assert curve.count() == 20
    assert curve.where("is_min").count() == 1 and curve.where("is_1se").count() == 1
    lam_min = curve.where("is_min").first()["lambda"]
    assert curve.where("is_1se").first()["lambda"] >= lam_min
    report = run.read("holdout", "report").first()
    assert 0 <= report["brier"] <= 1
    split = run.read("response_split", "split")
    over = run.read("oversample", "oversampled")
    minority = split.where("in_train").groupBy("will_donate").count().orderBy("count").first()["count"]
    assert over.count() == split.where("in_train").count() + minority


def test_entry_point_with_explicit_settings(spark, small_dir):
    from datetime import date

    from donorcast.plans.campaign import run_campaign

    out = tempfile.mkdtemp(prefix="camp-")
    rows = run_campaign(spark, small_dir, out, seed=7, as_of=date(2018, 6, 25), cost=2.0, params=PARAMS).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/assignment2.parquet").where("calibration = 0").count()
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
