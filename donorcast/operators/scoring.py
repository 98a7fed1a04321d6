"""Scoring with a linear model stored as a coefficient table, and decisions.

A fitted model is a handful of numbers: an intercept and one coefficient per
term on the original term scale.  Scoring is therefore a column expression
(no model object is shipped to executors and no UDF runs): the linear
predictor is the intercept plus the coefficients times the term columns.

Term names follow the design matrices: ``log1p_<feature>`` is ln(1 + feature)
(NULL where feature <= -1), any other name is the feature as a double.  A NULL
term makes the prediction NULL, so rows with an undefined term are never
silently scored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import log1p_term

INTERCEPT = "intercept"


def term_column(term: str) -> Column:
    """The column expression of a named model term."""
    if term.startswith("log1p_"):
        return log1p_term(term[len("log1p_"):])
    return F.col(term).cast("double")


def linear_predictor(coefficients: Mapping[str, float], from_terms: bool = False) -> Column:
    """intercept + sum(coefficient * term); zero coefficients are skipped.

    Terms are computed from feature columns, or read as columns of their own
    name when ``from_terms`` (rows of a design matrix).
    """
    eta = F.lit(float(coefficients.get(INTERCEPT, 0.0)))
    for term, value in coefficients.items():
        if term == INTERCEPT or value == 0.0:
            continue
        x = F.col(term).cast("double") if from_terms else term_column(term)
        eta = eta + F.lit(float(value)) * x
    return eta


def logistic(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def decision(score: Column, cost: float) -> Column:
    """1 when expected revenue covers the cost (score >= cost), 0 below it,
    NULL when the score is NULL or NaN (an undecidable contact)."""
    return (
        F.when(score.isNull() | F.isnan(score), F.lit(None).cast("int"))
        .when(score >= F.lit(float(cost)), F.lit(1))
        .otherwise(F.lit(0))
    )


def score_contacts(
    features: DataFrame,
    response: Mapping[str, float],
    amount: Mapping[str, float],
    cost: float,
    keep: list[str] | None = None,
) -> DataFrame:
    """contact_id, prob, amount, score, solicit for every feature row.

    Columns named in ``keep`` (such as known outcomes for a back-test) are
    carried along after ``contact_id``.

    prob = logistic(response predictor); amount = exp(amount predictor), the
    expected gift in euros when the contact responds; score = prob * amount.
    Labels are never read.
    """
    prob = logistic(linear_predictor(response))
    gift = F.exp(linear_predictor(amount))
    return (
        features.select("contact_id", *(keep or []), prob.alias("prob"), gift.alias("amount"))
        .withColumn("score", F.col("prob") * F.col("amount"))
        .withColumn("solicit", decision(F.col("score"), cost))
    )


def odds_shift(before: DataFrame, after: DataFrame, label: str) -> float:
    """log(odds of label 1 in ``before`` / odds in ``after``); 0 where a class is missing."""
    def log_odds(rows: DataFrame) -> float | None:
        ones, zeros = rows.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
        return math.log(ones / zeros) if ones and zeros else None

    old, new = log_odds(before), log_odds(after)
    return 0.0 if old is None or new is None else old - new


def brier(labelled: DataFrame, label: str = "will_donate", prob: str = "prob") -> DataFrame:
    """Mean squared error of probabilities over rows with a defined probability."""
    defined = F.col(prob).isNotNull() & ~F.isnan(F.col(prob))
    err = F.pow(F.col(label).cast("double") - F.col(prob), 2)
    return labelled.agg(
        F.avg(F.when(defined, err)).alias("brier"),
        F.count_if(defined).alias("rows"),
        F.count_if(~defined | F.col(prob).isNull()).alias("excluded"),
    )


def amount_errors(rows: DataFrame, actual: str, pred_log: str) -> DataFrame:
    """Squared errors of a log-scale amount prediction on three scales.

    mse_log compares logs, mse_amount compares euros, and mse_mixed
    compares a log label with a prediction in euros (the mismatched figure
    some reports quote).  Rows with an undefined prediction, or without a positive
    amount, are left out.
    """
    a = F.col(actual).cast("double")
    p = F.col(pred_log)
    used = rows.where(p.isNotNull() & ~F.isnan(p) & (a > 0))
    return used.agg(
        F.avg(F.pow(F.log(a) - p, 2)).alias("mse_log"),
        F.avg(F.pow(a - F.exp(p), 2)).alias("mse_amount"),
        F.avg(F.pow(F.log(a) - F.exp(p), 2)).alias("mse_mixed"),
        F.count(F.lit(1)).alias("rows"),
    )


def profit_backtest(scored: DataFrame, gift: str, cost: float) -> DataFrame:
    """Profit of soliciting whom the rule selects versus soliciting everyone.

    Unsolicited contacts give nothing; every solicitation costs ``cost``.
    """
    chosen = F.col("solicit") == F.lit(1)
    g = F.col(gift).cast("double")
    out = scored.agg(
        F.count_if(chosen).alias("solicited"),
        F.coalesce(F.sum(F.when(chosen, g)), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(g - F.lit(float(cost))), F.lit(0.0)).alias("profit_all"),
    )
    return out.select(
        "solicited",
        "revenue",
        (F.col("solicited") * F.lit(float(cost))).alias("cost"),
        (F.col("revenue") - F.col("solicited") * F.lit(float(cost))).alias("profit"),
        "profit_all",
    )


def profit_by_cost(scored: DataFrame, gift: str, costs: list[float]) -> DataFrame:
    """Solicited count and profits at each cost, in one pass over the scores.

    Every cost is a conditional aggregate of the same scan; the one result
    row is then unpivoted into one row per cost (no join with the grid).
    """
    s = F.col("score")
    g = F.col(gift).cast("double")
    valid = s.isNotNull() & ~F.isnan(s)
    aggs = []
    for i, c in enumerate(costs):
        take = valid & (s >= F.lit(float(c)))
        aggs += [
            F.count_if(take).alias(f"n{i}"),
            F.coalesce(F.sum(F.when(take, s - F.lit(float(c)))), F.lit(0.0)).alias(f"e{i}"),
            F.coalesce(F.sum(F.when(take, g - F.lit(float(c)))), F.lit(0.0)).alias(f"a{i}"),
        ]
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(c)).alias("cost"),
                F.col(f"n{i}").alias("solicited"),
                F.col(f"e{i}").alias("expected_profit"),
                F.col(f"a{i}").alias("actual_profit"),
            )
            for i, c in enumerate(costs)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def expected_profit(decisions: DataFrame, cost: float) -> DataFrame:
    """Expected revenue, cost and profit of the solicited contacts."""
    chosen = F.col("solicit") == F.lit(1)
    out = decisions.agg(
        F.count_if(chosen).alias("solicited"),
        F.coalesce(F.sum(F.when(chosen, F.col("score"))), F.lit(0.0)).alias("expected_revenue"),
    )
    return out.select(
        "solicited",
        "expected_revenue",
        (F.col("solicited") * F.lit(float(cost))).alias("cost"),
        (F.col("expected_revenue") - F.col("solicited") * F.lit(float(cost))).alias("expected_profit"),
    )


def solicit_counts(decisions: DataFrame) -> DataFrame:
    s = F.col("solicit")
    return decisions.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(s == 1).alias("solicited"),
        F.count_if(s == 0).alias("skipped"),
        F.count_if(s.isNull()).alias("undecided"),
    )


def segment_backtest(scored: DataFrame, gift: str, cost: float, segments: list[Column]) -> DataFrame:
    """Back-tested rule profit versus soliciting everyone, per segment.

    One grouped aggregation over the scored rows; unsolicited contacts give
    nothing and every solicitation costs ``cost``.
    """
    chosen = F.col("solicit") == F.lit(1)
    g = F.col(gift).cast("double")
    c = F.lit(float(cost))
    return scored.groupBy(*segments).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(chosen).alias("solicited"),
        F.count_if(g > 0).alias("responders"),
        F.coalesce(F.sum(F.when(chosen, g - c)), F.lit(0.0)).alias("profit_rule"),
        F.coalesce(F.sum(g - c), F.lit(0.0)).alias("profit_all"),
    )
