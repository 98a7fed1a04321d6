"""Calibrated probabilities against pooling by hand, and their laws on a whole run."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorcast.config import DEFAULT_PARAMS
from donorcast.plans import calibration
from donorcast.plans.campaign import CampaignRun


def _pooled(labels):
    """Means of neighbours, pooled until none is below the one before."""
    blocks = []
    for y in labels:
        blocks.append([y, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += n
    return [total / n for total, n in blocks for _ in range(n)]


def test_least_squares_in_order(spark):
    draw = np.random.default_rng(3)
    prob = np.sort(draw.random(300))
    label = (draw.random(300) < prob**2).astype(float)
    rows = spark.createDataFrame([(float(p), float(y)) for p, y in zip(prob, label)] + [(None, 1.0), (float("nan"), 1.0)], "prob double, label double")
    found = calibration.with_calibrated(rows, calibration.fit_calibration(rows)).toPandas()
    assert found.calibrated_prob[300:].isna().all()
    assert found.calibrated_prob[:300].tolist() == pytest.approx(_pooled(label))


def test_whole_run(spark, small_dir, monkeypatch):
    monkeypatch.setattr(calibration, "FOLDS", 2)
    params = replace(DEFAULT_PARAMS, n_lambda=10, n_folds=3)
    found = calibration.calibrated_response_probabilities(spark, small_dir, params)
    run = CampaignRun(spark, small_dir, params)
    assert found.columns == ["contact_id", "will_donate", "prob", "calibrated_prob"]
    held = run.read("response_split", "split").where("NOT in_train").count()
    assert found.where("will_donate IS NOT NULL").count() == held and found.count() == held + run.snapshot(0).count()
    rows = found.where("prob IS NOT NULL").toPandas().sort_values("prob")
    assert rows.calibrated_prob.is_monotonic_increasing and rows.calibrated_prob.between(0, 1).all()
    rate = run.read("response_split", "split").where("in_train").agg(F.avg("will_donate")).first()[0]
    assert abs(rows.calibrated_prob.mean() - rate) < abs(rows.prob.mean() - rate)  # oversampling overstates everyone
    assert found.where(F.col("prob").isNull() != F.col("calibrated_prob").isNull()).count() == 0
