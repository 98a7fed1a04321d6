import numpy as np
import pandas as pd
import pytest

from donorcast.operators import glm


def _data(seed=0, n=400):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 5)) * np.array([1.0, 10.0, 0.1, 5.0, 1.0]) + np.array([0, 50, 1, -3, 0])
    X[:, 4] = X[:, 0] * 0.95 + rng.normal(size=n) * 0.05  # a nearly collinear pair
    X = np.c_[X, np.ones(n)]  # a constant term
    eta = -1 + 0.8 * X[:, 0] - 0.05 * (X[:, 1] - 50)
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    g = 2 + 0.5 * X[:, 0] + rng.normal(size=n)
    pdf = pd.DataFrame(X, columns=[f"t{i}" for i in range(6)])
    pdf["y"], pdf["g"], pdf["fold"] = y, g, np.arange(n) % 4
    return pdf


TERMS = [f"t{i}" for i in range(6)]


def _std(X):
    mu, sd = X.mean(0), X.std(0)
    ok = sd > 0
    return mu, np.where(ok, sd, 1.0), ok


def _kkt_logistic(X, y, coef, lam):
    mu, sd, ok = _std(X)
    p = 1 / (1 + np.exp(-(coef[0] + X @ coef[1:])))
    grad = ((p - y)[:, None] * (X - mu) / sd).mean(0)  # gradient w.r.t. standardised slopes
    b = coef[1:] * sd
    assert abs((p - y).mean()) < 1e-7
    for j in range(X.shape[1]):
        if not ok[j]:
            assert coef[1 + j] == 0.0
        elif b[j] != 0:
            assert grad[j] + lam * np.sign(b[j]) == pytest.approx(0.0, abs=1e-6)
        else:
            assert abs(grad[j]) <= lam + 1e-6


def test_logistic_path_satisfies_kkt(spark):
    pdf = _data()
    df = spark.createDataFrame(pdf).repartition(3)
    lmax = glm.lambda_max(df, "y", TERMS, 1.0)
    lams = glm.lambda_sequence(lmax, 8, 1e-3)
    res = glm.binomial_path(df, "y", TERMS, lams, 1.0)
    X, y = pdf[TERMS].to_numpy(), pdf["y"].to_numpy()
    assert np.all(res.coef[-1, 0, 1:] == 0.0)
    for i, lam in enumerate(lams):
        _kkt_logistic(X, y, res.coef[-1, i], lam)


def test_logistic_fold_models_match_separate_fits(spark):
    pdf = _data(1)
    df = spark.createDataFrame(pdf)
    lams = glm.lambda_sequence(glm.lambda_max(df, "y", TERMS, 1.0), 5, 1e-2)
    cv = glm.binomial_path(df, "y", TERMS, lams, 1.0, fold="fold")
    sub = pdf[pdf.fold != 2]
    alone = glm.binomial_path(spark.createDataFrame(sub), "y", TERMS, lams, 1.0)
    X = pdf[TERMS].to_numpy()
    for i in range(len(lams)):
        a = 1 / (1 + np.exp(-(cv.coef[2, i, 0] + X @ cv.coef[2, i, 1:])))
        b = 1 / (1 + np.exp(-(alone.coef[-1, i, 0] + X @ alone.coef[-1, i, 1:])))
        assert np.max(np.abs(a - b)) < 1e-6
    held = pdf.fold == 2
    p = 1 / (1 + np.exp(-(cv.coef[2, 3, 0] + X[held] @ cv.coef[2, 3, 1:])))
    assert cv.heldout_sse[2, 3] == pytest.approx(((pdf.y[held] - p) ** 2).sum(), rel=1e-6)


def test_gaussian_path_satisfies_kkt(spark):
    pdf = _data(2)
    df = spark.createDataFrame(pdf)
    alpha = 0.6
    lams = glm.lambda_sequence(glm.lambda_max(df, "g", TERMS, alpha), 10, 1e-3)
    res = glm.gaussian_path(df, "g", TERMS, lams, alpha, fold="fold")
    X, y = pdf[TERMS].to_numpy(), pdf["g"].to_numpy()
    mu, sd, ok = _std(X)
    assert np.all(res.coef[-1, 0, 1:] == 0.0)
    for i, lam in enumerate(lams):
        c = res.coef[-1, i]
        r = y - c[0] - X @ c[1:]
        assert abs(r.mean()) < 1e-9
        grad = -(r[:, None] * (X - mu) / sd).mean(0)
        b = c[1:] * sd
        for j in range(len(TERMS)):
            if not ok[j]:
                continue
            if b[j] != 0:
                assert grad[j] + lam * (alpha * np.sign(b[j]) + (1 - alpha) * b[j]) == pytest.approx(0.0, abs=1e-8)
            else:
                assert abs(grad[j]) <= lam * alpha + 1e-8


def test_cv_choice_small_case():
    res = glm.PathResult(
        lambdas=np.array([1.0, 0.1, 0.01, 0.001]), coef=np.zeros((1, 4, 1)), heldout_sse=None,
        heldout_n=None, train_loss=np.zeros((1, 4)), folds=None,
    )
    # Two equal folds whose errors give means 0.30, 0.215, 0.20, 0.20 and SEs 0.01, 0.01, 0.02, 0.03.
    mean = np.array([0.30, 0.215, 0.20, 0.20])
    se = np.array([0.01, 0.01, 0.02, 0.03])
    res.heldout_sse = np.vstack([mean + se, mean - se])
    res.heldout_n = np.array([1.0, 1.0])
    curve = glm.cv_curve(res)
    assert curve["cv_se"] == pytest.approx(se)
    assert res.lambdas[curve["is_min"]][0] == 0.01
    assert res.lambdas[curve["is_1se"]][0] == 0.1


def test_response_fit_on_campaign_rows_is_optimal(spark, small_dir):
    """KKT check of the fixed-penalty lasso fit on the real design rows (collinear terms)."""
    from donorcast.operators.design import RESPONSE_TERMS, complete_rows
    from donorcast.plans import models

    fit = models.response_fit_at_lambda(spark, small_dir).toPandas().sort_values("contact_id")
    rows = complete_rows(models.response_design_matrix(spark, small_dir), RESPONSE_TERMS).toPandas()
    rows = rows.sort_values("contact_id")
    X, y = rows[RESPONSE_TERMS].to_numpy(float), rows["label"].to_numpy(float)
    mu, sd = X.mean(0), X.std(0)
    ok = sd > 0
    cov = ((X - mu) * (y - y.mean())[:, None]).mean(0)
    lam = 0.05 * max(abs(cov[ok]) / sd[ok])
    p = fit["prob"].to_numpy()
    grad = ((p - y)[:, None] * (X - mu) / np.where(ok, sd, 1.0)).mean(0)
    assert abs((p - y).mean()) < 1e-6
    # Every term's gradient stays within the penalty (equality holds on the active terms).
    assert np.all(np.abs(grad[ok]) <= lam * (1 + 1e-4) + 1e-7)


def test_missing_convergence_is_an_error(spark):
    df = spark.createDataFrame(_data(3))
    lams = glm.lambda_sequence(glm.lambda_max(df, "y", TERMS, 1.0), 3, 1e-2)
    with pytest.raises(RuntimeError, match="all rows, penalty"):
        glm.binomial_path(df, "y", TERMS, lams, 1.0, max_passes=1)


def test_amount_jobs_on_campaign_rows_are_optimal(spark, small_dir):
    """Optimality of every step of the amount path, and of the fit at a fixed penalty, on real rows."""
    from donorcast.operators.design import AMOUNT_TERMS, complete_rows
    from donorcast.plans import models

    rows = complete_rows(models.amount_design_matrix(spark, small_dir), ["log_amount", *AMOUNT_TERMS]).toPandas()
    rows = rows.sort_values("contact_id")
    X, y, alpha = rows[AMOUNT_TERMS].to_numpy(float), rows["log_amount"].to_numpy(float), 0.6
    mu, sd, ok = _std(X)
    Z = ((X - mu) / np.where(ok, sd, 1.0))[:, ok]

    def check(pred, slopes, lam):
        grad = Z.T @ (y - pred) / len(y) - lam * (1 - alpha) * slopes
        assert np.all(np.abs(grad) <= lam * alpha + 1e-7)
        assert np.allclose(grad[slopes != 0], lam * alpha * np.sign(slopes[slopes != 0]), atol=1e-7)

    path = models.amount_coefficient_path(spark, small_dir).toPandas()
    for step, part in path.groupby("step"):
        coef = part.set_index("term")["coefficient"]
        slopes = coef[AMOUNT_TERMS].to_numpy()
        check(coef["intercept"] + X @ slopes, (slopes * sd)[ok], part["lambda"].iloc[0])
    fit = models.amount_fit_at_lambda(spark, small_dir).toPandas().sort_values("contact_id")["pred_log_amount"].to_numpy()
    lam = 0.05 * max(abs(Z.T @ (y - y.mean())) / len(y)) / alpha
    slopes = np.linalg.lstsq(Z, fit - fit.mean(), rcond=None)[0]
    check(fit, np.where(np.abs(slopes) < 1e-9, 0.0, slopes), lam)


def test_fold_models_start_from_the_models_on_all_rows(spark, monkeypatch):
    evaluated, run = [], glm._binomial_pass
    monkeypatch.setattr(glm, "_binomial_pass", lambda *a: evaluated.append(set(a[-1])) or run(*a))
    glm.binomial_path(spark.createDataFrame(_data()), "y", TERMS, np.array([0.05, 0.01]), 1.0, fold="fold")
    assert evaluated[0] == {-1}
    assert sum(-1 not in e for e in evaluated) <= sum(-1 in e for e in evaluated)


def test_fold_models_keep_their_hessian(spark, monkeypatch):
    asked, run = [], glm._binomial_pass
    monkeypatch.setattr(glm, "_binomial_pass", lambda *a: asked.append((set(a[-1]), a[6].sum())) or run(*a))
    df = spark.createDataFrame(_data(n=20_000))
    glm.binomial_path(df, "y", TERMS, np.array([0.05, 0.01]), 1.0, fold="fold")
    assert all(hessians == 0 for folds, hessians in asked if -1 not in folds)


def test_sums_come_from_a_bounded_number_of_tasks(spark):
    def one_per_task(batches):
        list(batches)
        yield pd.DataFrame({"block": [0], "stats": [[1.0]]})

    cores = spark.sparkContext.defaultParallelism
    (row,) = glm._summed(spark.range(0, 1000, 1, 20 * cores), one_per_task)
    assert row["s"][0] <= 2 * cores


def test_moments_are_sums_over_each_fold(spark):
    rows = [(k % 3, float(k % 2), 1e6 + k, None if k == 4 else float(k * k)) for k in range(9)]
    found = glm.moments(spark.createDataFrame(rows, "fold int, y double, a double, b double"), "y", ["a", "b"], "fold")
    b = np.array([0.0 if r[3] is None else r[3] - found.shift[1] for r in rows])  # a missing value adds nothing
    a = np.array([r[2] for r in rows]) - found.shift[0]
    for k in range(3):
        assert found.n[k] == 3
        assert np.allclose(found.sxx[k], [[a[k::3] @ a[k::3], a[k::3] @ b[k::3]], [a[k::3] @ b[k::3], b[k::3] @ b[k::3]]])
