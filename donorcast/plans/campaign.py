"""The campaign job: raw tables to the decision list, in resumable stages.

Stages, each written under one run folder and marked complete only after all
its outputs are written:

1. ``features``       - the both-cohort feature snapshot, partitioned by cohort.
2. ``response_split`` - exact 80/20 split of the training cohort by outcome.
3. ``oversample``     - training rows plus synthetic minority rows.
4. ``response``       - 10-fold cross-validated lasso path, coefficients at
   the one-standard-error penalty.
5. ``amount_split``   - responders' exact 70/30 split by amount.
6. ``amount``         - cross-validated elastic-net path on log amount,
   coefficients at the least-error penalty.
7. ``holdout``        - hold-out errors of both models.
8. ``scoring``        - probability, gift, expected revenue and decision per
   contact of the scoring cohort.
9. ``submission``     - the (contact_id, solicit) list as tab-separated text.

Every random choice derives from one seed, so a run stopped anywhere and
started again with the same seed and input resumes after the last completed
stage and produces the same rows as an uninterrupted run.  The run folder is
keyed by the inputs' fingerprint, the seed and the parameters.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, CampaignParams
from ..operators import glm
from ..operators.design import (
    AMOUNT_TERMS, RESPONSE_TERMS, SMOTE_COLUMNS, amount_design, complete_rows, response_design,
)
from ..operators.features import FEATURE_COLUMNS
from ..operators.sampling import assign_folds, effective_folds, stratified_split
from ..operators.scoring import INTERCEPT, amount_errors, brier, linear_predictor, logistic, score_contacts
from ..operators.smote import smote
from ..sources.sinks import read_tsv, write_tsv
from ..sources.storage import exists, list_dirs, source_fingerprint, workspace
from ..sources.tables import CampaignTables
from .features import build_feature_snapshot
from .scoring import SUBMISSION_SCHEMA

HOLDOUT_COLUMNS = ["brier", "response_rows", "mse_log", "mse_amount", "mse_mixed", "amount_rows"]
STAGES = [
    "features", "response_split", "oversample", "response", "amount_split", "amount",
    "holdout", "scoring", "submission",
]


def coefficient_frame(spark: SparkSession, terms: list[str], coef: np.ndarray, lam: float) -> DataFrame:
    rows = [(INTERCEPT, float(coef[0]), float(lam))] + [
        (t, float(v), float(lam)) for t, v in zip(terms, coef[1:])
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, lambda double")


def curve_frame(spark: SparkSession, lambdas: np.ndarray, curve: dict) -> DataFrame:
    rows = [
        (i + 1, float(lambdas[i]), float(curve["cv_mean"][i]), float(curve["cv_se"][i]),
         bool(curve["is_min"][i]), bool(curve["is_1se"][i]))
        for i in range(len(lambdas))
    ]
    return spark.createDataFrame(
        rows, "step int, lambda double, cv_mean double, cv_se double, is_min boolean, is_1se boolean"
    )


def coefficients_of(df: DataFrame) -> dict[str, float]:
    return {r["term"]: r["coefficient"] for r in df.collect()}


@dataclass
class CampaignRun:
    """One resumable run of the campaign job over a folder of input tables."""

    spark: SparkSession
    data_dir: str
    params: CampaignParams = DEFAULT_PARAMS
    out_dir: str | None = None
    _cache: dict = field(default_factory=dict)

    def __post_init__(self):
        # Every state of the inputs and parameters has a folder of its own, so no run reuses another's stages.
        tag = source_fingerprint(self.spark, self.data_dir, ["contacts", "assignment2", "acts", "actions"])
        digest = hashlib.sha1(f"{tag}|{self.params!r}".encode()).hexdigest()[:16]
        if self.out_dir is None:
            self.out_dir = workspace(self.spark, "campaign_run", f"{self.data_dir}|{digest}")
        else:
            self.out_dir = f"{self.out_dir.rstrip('/')}/{digest}"

    # -- stage bookkeeping ----------------------------------------------------

    def _done_attempt(self, stage: str) -> str | None:
        base = f"{self.out_dir}/{stage}"
        for name in list_dirs(self.spark, base):
            if name.startswith("done-") and exists(self.spark, f"{base}/{name}/_SUCCESS"):
                return f"{base}/{name[len('done-'):]}"
        return None

    def _new_attempt(self, stage: str) -> str:
        return f"{self.out_dir}/{stage}/attempt-{uuid.uuid4().hex[:12]}"

    def _mark_done(self, stage: str, attempt: str) -> None:
        name = attempt.rsplit("/", 1)[1]
        self.spark.createDataFrame([(stage,)], "stage string").write.parquet(
            f"{self.out_dir}/{stage}/done-{name}"
        )

    def completed(self) -> list[str]:
        return [s for s in STAGES if self._done_attempt(s)]

    def _stage(self, stage: str, build) -> str:
        if stage in self._cache:
            return self._cache[stage]
        path = self._done_attempt(stage)
        if path is None:
            path = self._new_attempt(stage)
            build(path)
            self._mark_done(stage, path)
        self._cache[stage] = path
        return path

    def read(self, stage: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{getattr(self, stage)()}/{name}")

    # -- stages -------------------------------------------------------------------

    def features(self) -> str:
        def build(path):
            tables = CampaignTables.load(self.spark, self.data_dir)
            build_feature_snapshot(tables, self.params, f"{path}/snapshot")

        return self._stage("features", build)

    def snapshot(self, cohort: int | None = None) -> DataFrame:
        base = f"{self.features()}/snapshot"
        versions = [n for n in list_dirs(self.spark, base) if n.startswith("v-")]
        df = self.spark.read.parquet(f"{base}/{versions[-1]}")
        if cohort is not None:
            df = df.where(F.col("calibration") == cohort)
        return df.select(*FEATURE_COLUMNS, F.col("calibration").cast("int"))

    def response_split(self) -> str:
        p = self.params

        def build(path):
            calib = self.snapshot(1)
            split = stratified_split(
                calib.select("contact_id", "will_donate"), ["will_donate"], "contact_id",
                p.response_train_share, p.seed, "response_split",
            )
            split.write.parquet(f"{path}/split")

        return self._stage("response_split", build)

    def oversample(self) -> str:
        p = self.params

        def build(path):
            split = self.read("response_split", "split")
            train = self.snapshot(1).join(split.where("in_train").select("contact_id"), "contact_id")
            over = smote(train, "contact_id", "will_donate", SMOTE_COLUMNS, p.smote_k, p.smote_dup_size, p.seed)
            over.write.parquet(f"{path}/oversampled")

        return self._stage("oversample", build)

    def response(self) -> str:
        p = self.params

        def build(path):
            over = self.read("oversample", "oversampled")
            design = complete_rows(response_design(over, ["contact_id", "copy"]), ["label", *RESPONSE_TERMS])
            n = design.count()
            k = effective_folds(n, p.n_folds)
            folded = assign_folds(design, ["contact_id", "copy"], k, p.seed, "response_fold")
            folded.write.parquet(f"{path}/design")
            folded = self.spark.read.parquet(f"{path}/design").cache()
            lmax = glm.lambda_max(folded, "label", RESPONSE_TERMS, p.response_alpha)
            lambdas = glm.lambda_sequence(lmax, p.n_lambda, p.lambda_min_ratio)
            path_fit = glm.binomial_path(folded, "label", RESPONSE_TERMS, lambdas, p.response_alpha, fold="fold")
            folded.unpersist()
            curve = glm.cv_curve(path_fit)
            curve_frame(self.spark, lambdas, curve).write.parquet(f"{path}/cv_curve")
            chosen = int(np.flatnonzero(curve["is_1se" if p.response_rule == "1se" else "is_min"])[0])
            coef = path_fit.coef[-1, chosen]
            coefficient_frame(self.spark, RESPONSE_TERMS, coef, lambdas[chosen]).write.parquet(
                f"{path}/coefficients"
            )

        return self._stage("response", build)

    def amount_split(self) -> str:
        p = self.params

        def build(path):
            responders = self.snapshot(1).where(F.col("final_amount") != 0)
            stats = responders.agg(
                F.count(F.lit(1)).alias("n"), F.count_distinct("final_amount").alias("d")
            ).first()
            n, d = int(stats["n"]), int(stats["d"])
            unstratified = d == 1 or d > n / 2
            split = stratified_split(
                responders.select("contact_id", "final_amount"),
                None if unstratified else ["final_amount"], "contact_id",
                p.amount_train_share, p.seed, "amount_split", unstratified_floor=unstratified,
            )
            split.write.parquet(f"{path}/split")

        return self._stage("amount_split", build)

    def amount(self) -> str:
        p = self.params

        def build(path):
            responders = self.snapshot(1).where(F.col("final_amount") != 0)
            split = self.read("amount_split", "split")
            train = responders.join(split.where("in_train").select("contact_id"), "contact_id")
            design = complete_rows(amount_design(train), ["log_amount", *AMOUNT_TERMS])
            rows = design.count()
            k = effective_folds(rows, p.n_folds)
            folded = assign_folds(design, ["contact_id"], k, p.seed, "amount_fold")
            folded.write.parquet(f"{path}/design")
            folded = self.spark.read.parquet(f"{path}/design")
            lmax = glm.lambda_max(folded, "log_amount", AMOUNT_TERMS, p.amount_alpha)
            lambdas = glm.lambda_sequence(lmax, p.n_lambda, p.lambda_min_ratio)
            path_fit = glm.gaussian_path(folded, "log_amount", AMOUNT_TERMS, lambdas, p.amount_alpha, fold="fold")
            curve = glm.cv_curve(path_fit)
            curve_frame(self.spark, lambdas, curve).write.parquet(f"{path}/cv_curve")
            chosen = int(np.flatnonzero(curve["is_min" if p.amount_rule == "min" else "is_1se"])[0])
            coef = path_fit.coef[-1, chosen]
            coefficient_frame(self.spark, AMOUNT_TERMS, coef, lambdas[chosen]).write.parquet(
                f"{path}/coefficients"
            )

        return self._stage("amount", build)

    def models(self) -> tuple[dict[str, float], dict[str, float]]:
        return (
            coefficients_of(self.read("response", "coefficients")),
            coefficients_of(self.read("amount", "coefficients")),
        )

    def holdout(self) -> str:
        def build(path):
            response, amount = self.models()
            calib = self.snapshot(1)
            r_hold = calib.join(
                self.read("response_split", "split").where(~F.col("in_train")).select("contact_id"), "contact_id"
            )
            prob = logistic(linear_predictor(response))
            b = brier(r_hold.select("will_donate", prob.alias("prob"))).select(
                "brier", F.col("rows").alias("response_rows")
            )
            a_hold = calib.join(
                self.read("amount_split", "split").where(~F.col("in_train")).select("contact_id"), "contact_id"
            )
            a = amount_errors(
                a_hold.select("final_amount", linear_predictor(amount).alias("p")), "final_amount", "p"
            ).select("mse_log", "mse_amount", "mse_mixed", F.col("rows").alias("amount_rows"))
            # Two one-row aggregates side by side.
            row = {**b.first().asDict(), **a.first().asDict()}
            self.spark.createDataFrame(
                [tuple(row[c] for c in HOLDOUT_COLUMNS)],
                "brier double, response_rows bigint, mse_log double, mse_amount double, "
                "mse_mixed double, amount_rows bigint",
            ).write.parquet(f"{path}/report")

        return self._stage("holdout", build)

    def scoring(self) -> str:
        def build(path):
            response, amount = self.models()
            decided = score_contacts(self.snapshot(0), response, amount, self.params.cost)
            decided.write.parquet(f"{path}/decisions")

        return self._stage("scoring", build)

    def submission(self) -> str:
        def build(path):
            decided = self.read("scoring", "decisions")
            write_tsv(decided.select("contact_id", "solicit"), f"{path}/submission.tsv", ["contact_id"])

        return self._stage("submission", build)

    def run(self, until: str = "submission") -> "CampaignRun":
        for stage in STAGES[: STAGES.index(until) + 1]:
            getattr(self, stage)()
        return self


def run_campaign(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = DEFAULT_PARAMS.seed,
    as_of=DEFAULT_PARAMS.as_of,
    cost: float = DEFAULT_PARAMS.cost,
    params: CampaignParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Run or resume the campaign job; returns the delivered (contact_id, solicit) list.

    ``output_dir`` holds every stage; running again with the same inputs
    and arguments resumes after the last completed stage.
    """
    run = CampaignRun(spark, input_dir, replace(params, seed=seed, as_of=as_of, cost=cost), output_dir).run()
    return read_tsv(spark, f"{run.submission()}/submission.tsv", SUBMISSION_SCHEMA).orderBy("contact_id")
