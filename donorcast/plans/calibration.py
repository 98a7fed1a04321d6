"""Probabilities of a gift that match how often contacts really give.

The response model learns from oversampled givers, and a penalised model pulls
its probabilities together.  A non-decreasing function, fitted on predictions for
contacts that the predicting model has not seen, maps them to observed rates.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, CampaignParams
from ..operators.sampling import assign_folds
from ..operators.scoring import brier, linear_predictor, logistic
from ..sources.storage import new_version, publish_parquet, workspace
from .campaign import CampaignRun, coefficients_of

log = logging.getLogger(__name__)

FOLDS = 5


@dataclass
class FoldRun(CampaignRun):
    """A campaign's response model trained as usual, but without the contacts of one fold."""

    whole: CampaignRun | None = None
    folds: str = ""  # stored (contact_id, fold) of the training contacts
    fold: int = 0

    def __post_init__(self):
        super().__post_init__()
        self.out_dir = f"{self.out_dir}/without-fold-{self.fold}"

    def features(self) -> str:
        return self.whole.features()

    def response_split(self) -> str:
        def build(path):
            left = self.spark.read.parquet(self.folds).where(F.col("fold") != self.fold).select("contact_id", F.lit(True).alias("in_train"))
            self.whole.read("response_split", "split").select("contact_id", "will_donate").join(left, "contact_id").write.parquet(f"{path}/split")

        return self._stage("response_split", build)

    def predictions(self) -> DataFrame:
        """Label and probability of the contacts that the model was trained without."""
        held = self.spark.read.parquet(self.folds).where(F.col("fold") == self.fold).select("contact_id")
        prob = logistic(linear_predictor(coefficients_of(self.read("response", "coefficients"))))
        return self.snapshot(1).join(held, "contact_id").select("contact_id", F.col("will_donate").cast("double").alias("label"), prob.alias("prob"))


def _defined(prob: Column) -> Column:
    return prob.isNotNull() & ~F.isnan(prob)


def fit_calibration(predictions: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of ``prob`` with the least squared error against ``label``."""
    return IsotonicRegression(featuresCol="prob", labelCol="label").fit(predictions.where(_defined(F.col("prob"))))


def with_calibrated(rows: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Add ``calibrated_prob``; null where ``prob`` is null or undefined."""
    known = rows.withColumn("_prob", F.when(_defined(F.col("prob")), F.col("prob")).otherwise(0.0))
    model = model.copy().setFeaturesCol("_prob").setPredictionCol("_calibrated")
    return model.transform(known).withColumn("calibrated_prob", F.when(_defined(F.col("prob")), F.col("_calibrated"))).drop("_prob", "_calibrated")


def calibrated_response_probabilities(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Probability as modelled and as calibrated, for hold-out contacts and those to be scored.

    The training contacts are dealt into folds, and each gets its probability
    from a model trained without its fold, synthetic rows included.  Hold-out
    contacts only serve to report the Brier score before and after, in the log.
    The calibration is stored in the workspace.
    """
    run = CampaignRun(spark, data_dir, params)
    split = run.read("response_split", "split")
    base = workspace(spark, "response_calibration", run.out_dir)
    dealt = assign_folds(split.where("in_train").select("contact_id"), ["contact_id"], FOLDS, params.seed, "calibration_fold")
    folds = publish_parquet(dealt, f"{base}/folds")
    parts = [FoldRun(spark, data_dir, params, whole=run, folds=folds, fold=k) for k in range(FOLDS)]
    run.response()
    with ThreadPoolExecutor(FOLDS) as pool:  # each is a chain of small jobs
        predictions = list(pool.map(FoldRun.predictions, parts))
    seen = predictions[0]
    for part in predictions[1:]:
        seen = seen.unionByName(part)
    model = fit_calibration(seen)
    model.write().save(new_version(f"{base}/function"))

    prob = logistic(linear_predictor(coefficients_of(run.read("response", "coefficients"))))
    held = run.snapshot(1).join(split.where("NOT in_train").select("contact_id"), "contact_id")
    rows = held.select("contact_id", "will_donate", prob.alias("prob")).unionByName(
        run.snapshot(0).select("contact_id", F.lit(None).cast("int").alias("will_donate"), prob.alias("prob"))
    )
    found = spark.read.parquet(publish_parquet(with_calibrated(rows, model), f"{base}/probabilities"))
    known = found.where("will_donate IS NOT NULL")
    before, after = (brier(known, prob=c).first().brier for c in ("prob", "calibrated_prob"))
    log.info("Brier score on hold-out contacts: %s before calibration, %s after", before, after)
    return found
