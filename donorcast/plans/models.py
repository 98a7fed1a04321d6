"""Model jobs: splits, oversampling, design matrices, penalty paths, fits,
cross-validation, training, hold-out evaluation, scoring and delivery.

The training jobs are stages of ``plans.campaign.CampaignRun``: a job that
needs a trained model runs (or resumes) the campaign run up to that stage,
so the split, the oversampled rows and the cross-validation curve that a
model was trained on are the persisted ones.  The fixed-penalty fits and
path reports run directly on the full calibration cohort.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, CampaignParams
from ..operators import glm
from ..operators.design import (
    AMOUNT_TERMS, RESPONSE_TERMS, SMOTE_COLUMNS, amount_design, complete_rows, response_design,
)
from ..operators.features import feature_table
from ..operators.neighbours import approximate_neighbours, exact_neighbours
from ..operators.scoring import INTERCEPT, linear_predictor, logistic
from ..operators.smote import minority_class
from ..sources.sinks import read_tsv
from ..sources.storage import checkpoint_root
from ..sources.tables import CampaignTables
from .campaign import CampaignRun
from .scoring import SUBMISSION_SCHEMA


def _calibration(spark: SparkSession, data_dir: str, params: CampaignParams) -> DataFrame:
    return feature_table(CampaignTables.load(spark, data_dir), params, cohort=1)


# -- splits and oversampling ----------------------------------------------------


def response_split(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Exact stratified 80/20 split of the calibration cohort by will_donate."""
    return CampaignRun(spark, data_dir, params).read("response_split", "split").select(
        "contact_id", "will_donate", "in_train"
    )


def amount_split(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Exact 70/30 split of the responders, stratified by distinct amount."""
    return CampaignRun(spark, data_dir, params).read("amount_split", "split").select(
        "contact_id", F.col("final_amount").cast("double"), "in_train"
    )


def smote_oversample(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Training rows plus one synthetic row per minority training row."""
    return CampaignRun(spark, data_dir, params).read("oversample", "oversampled").select(
        "contact_id", F.col("copy").cast("int"), *SMOTE_COLUMNS
    )


def _minority_points(spark, data_dir, params):
    checkpoint_root(spark)
    calib = _calibration(spark, data_dir, params).select("contact_id", *SMOTE_COLUMNS).checkpoint()
    value, size = minority_class(calib, "will_donate")
    return calib.where(F.col("will_donate") == value), max(0, min(params.smote_k, size - 1))


def minority_neighbours(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Exact k nearest class-mates of every row of the rarer will_donate class."""
    points, k = _minority_points(spark, data_dir, params)
    return exact_neighbours(points, "contact_id", SMOTE_COLUMNS, k)


def approx_minority_neighbours(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS
) -> DataFrame:
    """Near class-mates found from projection-order candidates only (bounded work)."""
    points, k = _minority_points(spark, data_dir, params)
    return approximate_neighbours(points, "contact_id", SMOTE_COLUMNS, k, params.seed)


# -- design matrices and penalty grids ------------------------------------------


def response_design_matrix(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """The 24 response terms and the label of every calibration contact."""
    return response_design(_calibration(spark, data_dir, params))


def amount_design_matrix(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """The 6 log-scale amount terms and the log-amount label of every responder."""
    calib = _calibration(spark, data_dir, params).where(F.col("final_amount") != 0)
    return amount_design(calib)


def _response_rows(spark, data_dir, params) -> DataFrame:
    checkpoint_root(spark)
    return complete_rows(response_design_matrix(spark, data_dir, params), RESPONSE_TERMS).checkpoint()


def _amount_rows(spark, data_dir, params) -> DataFrame:
    checkpoint_root(spark)
    return complete_rows(amount_design_matrix(spark, data_dir, params), ["log_amount", *AMOUNT_TERMS]).checkpoint()


def _grid_rows(spark, model: str, lambdas: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        [(model, i + 1, float(v)) for i, v in enumerate(lambdas)], "model string, step int, lambda double"
    )


def lambda_grid(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """The 100 penalties of each model's path, from the largest useful one down."""
    r = _response_rows(spark, data_dir, params)
    a = _amount_rows(spark, data_dir, params)
    r_max = glm.lambda_max(r, "label", RESPONSE_TERMS, params.response_alpha)
    a_max = glm.lambda_max(a, "log_amount", AMOUNT_TERMS, params.amount_alpha)
    return _grid_rows(spark, "response", glm.lambda_sequence(r_max, params.n_lambda, params.lambda_min_ratio)).unionByName(
        _grid_rows(spark, "amount", glm.lambda_sequence(a_max, params.n_lambda, params.lambda_min_ratio))
    )


# -- fits at a fixed penalty and along the path ---------------------------------


def _coef_map(terms: list[str], coef: np.ndarray) -> dict[str, float]:
    return {INTERCEPT: float(coef[0]), **{t: float(v) for t, v in zip(terms, coef[1:])}}


def response_fit_at_lambda(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS, share: float = 0.05
) -> DataFrame:
    """Lasso logistic fit on all calibration rows at share x lambda_max; fitted probabilities."""
    rows = _response_rows(spark, data_dir, params)
    lmax = glm.lambda_max(rows, "label", RESPONSE_TERMS, params.response_alpha)
    fit = glm.binomial_path(rows, "label", RESPONSE_TERMS, np.array([share * lmax]), params.response_alpha)
    coef = _coef_map(RESPONSE_TERMS, fit.coef[-1, -1])
    return rows.select("contact_id", logistic(linear_predictor(coef, from_terms=True)).alias("prob"))


def amount_fit_at_lambda(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS, share: float = 0.05
) -> DataFrame:
    """Elastic-net fit of log amount on all responders at share x lambda_max; predictions."""
    rows = _amount_rows(spark, data_dir, params)
    lmax = glm.lambda_max(rows, "log_amount", AMOUNT_TERMS, params.amount_alpha)
    fit = glm.gaussian_path(rows, "log_amount", AMOUNT_TERMS, np.array([share * lmax]), params.amount_alpha)
    coef = _coef_map(AMOUNT_TERMS, fit.coef[-1, -1])
    return rows.select("contact_id", linear_predictor(coef, from_terms=True).alias("pred_log_amount"))


def amount_coefficient_path(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Coefficients of the amount model at every penalty of its path."""
    rows = _amount_rows(spark, data_dir, params)
    lmax = glm.lambda_max(rows, "log_amount", AMOUNT_TERMS, params.amount_alpha)
    lambdas = glm.lambda_sequence(lmax, params.n_lambda, params.lambda_min_ratio)
    fit = glm.gaussian_path(rows, "log_amount", AMOUNT_TERMS, lambdas, params.amount_alpha)
    names = [INTERCEPT, *AMOUNT_TERMS]
    out = []
    for i, lam in enumerate(lambdas):
        for j, name in enumerate(names):
            v = float(fit.coef[-1, i, j])
            out.append((i + 1, name, float(lam), v, bool(j == 0 or v != 0.0)))
    return spark.createDataFrame(out, "step int, term string, lambda double, coefficient double, nonzero boolean")


def response_path_fit(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Fit quality (mean log-loss, deviance ratio) along the response penalty path."""
    rows = _response_rows(spark, data_dir, params)
    lmax = glm.lambda_max(rows, "label", RESPONSE_TERMS, params.response_alpha)
    lambdas = glm.lambda_sequence(lmax, params.n_lambda, params.lambda_min_ratio)
    fit = glm.binomial_path(rows, "label", RESPONSE_TERMS, lambdas, params.response_alpha)
    ybar = rows.agg(F.avg("label")).first()[0]
    null_nll = -(ybar * np.log(ybar) + (1 - ybar) * np.log(1 - ybar)) if 0 < ybar < 1 else 0.0
    out = []
    for i, lam in enumerate(lambdas):
        nll = float(fit.train_loss[-1, i])
        ratio = 1.0 - nll / null_nll if null_nll > 0 else 0.0
        out.append((i + 1, float(lam), nll, float(ratio)))
    return spark.createDataFrame(out, "step int, lambda double, mean_nll double, dev_ratio double")


# -- cross-validation and training (campaign stages) -----------------------------


def response_cv_curve(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """10-fold cross-validated Brier error along the lasso response path."""
    return CampaignRun(spark, data_dir, params).read("response", "cv_curve")


def amount_cv_curve(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """10-fold cross-validated squared error along the elastic-net amount path."""
    return CampaignRun(spark, data_dir, params).read("amount", "cv_curve")


def response_model_training(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Coefficients of the trained response model at the one-standard-error penalty."""
    return CampaignRun(spark, data_dir, params).read("response", "coefficients").select("term", "coefficient")


def amount_model_training(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Coefficients of the trained gift-size model at the least-error penalty."""
    return CampaignRun(spark, data_dir, params).read("amount", "coefficients").select("term", "coefficient")


def holdout_evaluation(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Hold-out Brier score of the response model and squared errors of the gift model."""
    return CampaignRun(spark, data_dir, params).read("holdout", "report")


def campaign_scoring(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """Probability, expected gift, score and decision for every contact to be scored."""
    return CampaignRun(spark, data_dir, params).read("scoring", "decisions")


def submission_export(spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS) -> DataFrame:
    """The delivered decision list, read back from its tab-separated file."""
    path = CampaignRun(spark, data_dir, params).submission()
    return read_tsv(spark, f"{path}/submission.tsv", SUBMISSION_SCHEMA).orderBy("contact_id")


def campaign_run(
    spark: SparkSession, data_dir: str, params: CampaignParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Run (or resume) the whole campaign job and return the delivered list.

    Without ``out_dir`` the run lives in the session's workspace, keyed by
    the inputs and parameters; ``plans.campaign.run_campaign`` takes every
    location and setting explicitly.
    """
    run = CampaignRun(spark, data_dir, params, out_dir).run()
    return read_tsv(spark, f"{run.submission()}/submission.tsv", SUBMISSION_SCHEMA).orderBy("contact_id")


# DuckDB statements of the jobs whose result SQL can state exactly.
def _design_sql() -> tuple[str, str]:
    from .features import CALIBRATION_FEATURE_TABLE_SQL

    def term(t: str) -> str:
        if t.startswith("log1p_"):
            x = t[len("log1p_"):]
            return f"CASE WHEN {x} > -1 THEN ln(1 + CAST({x} AS DOUBLE)) END AS {t}"
        return f"CAST({t} AS DOUBLE) AS {t}"

    response = (
        "SELECT contact_id, CAST(will_donate AS DOUBLE) AS label, "
        + ", ".join(term(t) for t in RESPONSE_TERMS)
        + f" FROM ({CALIBRATION_FEATURE_TABLE_SQL})"
    )
    amount = (
        "SELECT contact_id, CASE WHEN final_amount > 0 THEN ln(final_amount) END AS log_amount, "
        + ", ".join(term(t) for t in AMOUNT_TERMS)
        + f" FROM ({CALIBRATION_FEATURE_TABLE_SQL}) WHERE final_amount <> 0"
    )
    return response, amount


RESPONSE_DESIGN_MATRIX_SQL, AMOUNT_DESIGN_MATRIX_SQL = _design_sql()


def _lambda_grid_sql() -> str:
    def model(name: str, design: str, label: str, terms: list[str], alpha: float) -> str:
        complete = " AND ".join(f"{c} IS NOT NULL" for c in [label, *terms])
        ratios = " UNION ALL ".join(
            f"SELECT CASE WHEN var_pop({t}) > 0 THEN abs(covar_pop({t}, {label})) / (sqrt(var_pop({t})) * {alpha}) "
            f"END AS r FROM d" for t in terms
        )
        return (
            f"SELECT '{name}' AS model, CAST(i AS INTEGER) AS step, "
            f"coalesce(m.lmax, 0.0) * power(1e-4, (i - 1) / 99.0) AS lambda "
            f"FROM (WITH d AS (SELECT * FROM ({design}) WHERE {complete}) SELECT max(r) AS lmax FROM ({ratios})) m, "
            f"range(1, 101) t(i)"
        )

    return (
        model("response", RESPONSE_DESIGN_MATRIX_SQL, "label", RESPONSE_TERMS, 1.0)
        + " UNION ALL "
        + model("amount", AMOUNT_DESIGN_MATRIX_SQL, "log_amount", AMOUNT_TERMS, 0.6)
    )


LAMBDA_GRID_SQL = _lambda_grid_sql()


def _minority_neighbours_sql() -> str:
    from .features import CALIBRATION_FEATURE_TABLE_SQL

    dist = " + ".join(f"power(CAST(a.{c} AS DOUBLE) - CAST(b.{c} AS DOUBLE), 2)" for c in SMOTE_COLUMNS)
    return f"""
WITH f AS ({CALIBRATION_FEATURE_TABLE_SQL}),
cls AS (
    SELECT CASE WHEN count(*) FILTER (WHERE will_donate = 1) <= count(*) FILTER (WHERE will_donate = 0)
                THEN 1 ELSE 0 END AS v,
           least(count(*) FILTER (WHERE will_donate = 1), count(*) FILTER (WHERE will_donate = 0)) AS m
    FROM f
),
pts AS (SELECT f.* FROM f, cls WHERE f.will_donate = cls.v),
pairs AS (
    SELECT a.contact_id, b.contact_id AS neighbour_id, sqrt({dist}) AS distance
    FROM pts a JOIN pts b ON a.contact_id <> b.contact_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY distance, neighbour_id) AS rank FROM pairs
)
SELECT contact_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance
FROM ranked, cls WHERE rank <= least(5, cls.m - 1)
"""


MINORITY_NEIGHBOURS_SQL = _minority_neighbours_sql()
