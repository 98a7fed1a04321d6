"""Elastic-net regression paths on Spark, for cross-validation at scale.

Both campaign models minimise a mean loss plus
lambda * (alpha * |b|_1 + (1 - alpha) / 2 * |b|_2^2) over slopes b on
standardised terms (population mean and deviation of the training rows), with
an unpenalised intercept; constant terms get slope 0.  Coefficients are
reported on the original term scale.

The data never leaves the executors:

* **Gaussian** (gift size).  The loss is quadratic, so one grouped
  aggregation of the per-fold moments (counts, sums, cross products) holds
  everything: each fold model uses the totals minus its fold, its held-out
  error follows from the fold's own moments, and coordinate descent runs on
  the small Gram matrix.  Ten folds times a hundred penalties cost one pass.

* **Binomial** (response).  Proximal Newton: each pass computes, for every
  model at once (every penalty of the path for each held-out fold and for
  all rows), the gradient, Hessian and loss at the current coefficients.
  Each task reduces its Arrow batches to one partial-sum vector with NumPy;
  the vectors are summed by Spark's vector summariser, and only that sum
  reaches the driver, where an exact active-set method solves each model's
  small quadratic sub-problem.  Steps that do not lower the objective are
  halved.  The models on all rows advance together first; those without a
  fold start from their solutions, which are close, and need a few passes
  instead of ten to twenty, most of them without a new Hessian.

Terms are shifted by their overall means before any moment is taken, which
keeps the sums of squares well conditioned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ZERO_SLOPE = 1e-10
_SHRINK = 0.02  # a kept Hessian is good enough while each step is shorter than this share of the last


def lambda_sequence(lambda_max: float, n: int = 100, min_ratio: float = 1e-4) -> np.ndarray:
    """n log-spaced penalties from lambda_max down to min_ratio * lambda_max."""
    if n == 1:
        return np.array([lambda_max])
    steps = np.arange(n) / (n - 1)
    return lambda_max * np.power(min_ratio, steps)


def lambda_max(design: DataFrame, label: str, terms: list[str], alpha: float) -> float:
    """Smallest penalty with all slopes 0: max |cov(x, y)| / (sd(x) * alpha).

    Population moments; terms without variance are skipped; 0 when no
    term varies.
    """
    aggs = []
    for i, t in enumerate(terms):
        aggs += [F.covar_pop(t, label).alias(f"c{i}"), F.var_pop(t).alias(f"v{i}")]
    r = design.agg(*aggs).first()
    best = 0.0
    for i in range(len(terms)):
        v, c = r[f"v{i}"], r[f"c{i}"]
        if v is None or c is None or not v > 0.0:
            continue
        best = max(best, abs(c) / (np.sqrt(v) * alpha))
    return float(best)


# ----------------------------------------------------------------------------
# Quadratic sub-problem: coordinate descent, vectorised over models.


def _active_set(Q, c, b, l1, l2, free, tol=1e-12, max_iter=None):
    """Exact minimiser of 1/2 b'Qb - c'b + sum l1|b| + 1/2 sum l2 b^2 for one model.

    Primal active-set method (as for the lasso by Osborne, Presnell and
    Turlach, 2000): solve on the current non-zero set with fixed signs,
    step back to the first sign change and drop that coordinate, or add the
    coordinate that violates optimality the most, until the optimality
    (KKT) conditions hold.  ``b`` is a warm start; ``free`` marks coordinates
    allowed to move.
    """
    d = len(c)
    max_iter = max_iter or 20 * d + 20
    scale = max(1.0, float(np.max(np.abs(c))))
    b = np.where(free, b, 0.0).astype(float)
    unpen = free & (l1 == 0)
    act = free & ((b != 0.0) | unpen)
    sgn = np.sign(b)
    for _ in range(max_iter):
        idx = np.flatnonzero(act)
        if len(idx):
            A = Q[np.ix_(idx, idx)] + np.diag(l2[idx] + 1e-14)
            rhs = c[idx] - l1[idx] * sgn[idx]
            try:
                h = np.linalg.solve(A, rhs)
            except np.linalg.LinAlgError:
                h = np.linalg.lstsq(A, rhs, rcond=None)[0]
            pen = l1[idx] > 0
            flips = pen & (sgn[idx] * h < 0)
            if flips.any():
                cur = b[idx]
                t = np.ones(len(idx))
                t[flips] = cur[flips] / (cur[flips] - h[flips])
                step = float(np.min(t[flips]))
                b[idx] = cur + step * (h - cur)
                hit = idx[flips & (t <= step + 1e-15)]
                b[hit] = 0.0
                act[hit] = False
                sgn[hit] = 0.0
                continue
            b[:] = 0.0
            b[idx] = h
        else:
            b[:] = 0.0
        g = c - Q @ b
        viol = np.where(free & ~act, np.abs(g) - l1, -np.inf)
        j = int(np.argmax(viol))
        if viol[j] <= tol * scale:
            return b
        act[j] = True
        sgn[j] = np.sign(g[j])
    # Rounding can make a coordinate enter and leave without end at the optimum itself.
    g = c - Q @ b - l2 * b
    off = np.where(b != 0.0, np.abs(g - l1 * np.sign(b)), np.maximum(np.abs(g) - l1, 0.0))
    if np.max(np.where(free, off, 0.0)) > 1e-6 * scale:
        raise RuntimeError(f"the quadratic sub-problem did not converge in {max_iter} steps")
    return b


def solve_quadratic(
    Q: np.ndarray, c: np.ndarray, b0: np.ndarray, lam, alpha: float,
    penalised: np.ndarray, active: np.ndarray,
) -> np.ndarray:
    """argmin_b 1/2 b'Qb - c'b + lam * sum_j pen_j (alpha |b_j| + (1 - alpha)/2 b_j^2).

    Q: (M, d, d); c, b0: (M, d); ``lam`` a scalar or one penalty per model;
    ``penalised`` (d,) marks penalised coordinates (the intercept is not);
    ``active`` (M, d) marks coordinates free to move (constant terms stay 0).
    Each model is solved exactly by ``_active_set``, warm-started at ``b0``.
    """
    M, d, _ = Q.shape
    lam = np.broadcast_to(np.asarray(lam, dtype=float), (M,))
    out = np.zeros((M, d))
    for m in range(M):
        l1 = lam[m] * alpha * penalised
        l2 = lam[m] * (1.0 - alpha) * penalised
        out[m] = _active_set(Q[m], c[m], b0[m], l1, l2, active[m])
    return out


# ----------------------------------------------------------------------------
# Moments.

_SUMS_SCHEMA = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("stats", T.ArrayType(T.DoubleType()))])
_TASKS_PER_CORE = 2


def _summed(data: DataFrame, partial) -> list:
    """Rows ``(block, s)`` in order of block: the sums of the vectors that ``partial`` returns for each task.

    A task returns as much for few rows as for many, so there are only so many
    tasks as keep all cores busy: what is shuffled does not grow with the rows.
    """
    tasks = _TASKS_PER_CORE * data.sparkSession.sparkContext.defaultParallelism
    sums = data.coalesce(tasks).mapInPandas(partial, _SUMS_SCHEMA)
    # Summed per block, so that several tasks share the work.
    sums = sums.select("block", array_to_vector("stats").alias("v")).groupBy("block").agg(Summarizer.sum(F.col("v")).alias("s"))
    return sorted(sums.collect(), key=lambda r: r["block"])


@dataclass
class Moments:
    """Per-fold sums of the shifted terms x' = x - shift and label y' = y - yshift."""

    folds: np.ndarray  # (K,) fold ids
    n: np.ndarray  # (K,)
    sx: np.ndarray  # (K, p)
    sy: np.ndarray  # (K,)
    sxx: np.ndarray  # (K, p, p)
    sxy: np.ndarray  # (K, p)
    syy: np.ndarray  # (K,)
    shift: np.ndarray  # (p,)
    yshift: float


def _sum_products(columns: list[str]):
    """mapInPandas function: for each fold in a task, the sums of all products of two ``columns``."""
    def run(batches):
        sums = {}
        for pdf in batches:
            values, folds = pdf[columns].to_numpy(dtype=float), pdf["fold"].to_numpy()
            for k in np.unique(folds):
                some = values[folds == k]
                sums[int(k)] = sums.get(int(k), 0.0) + some.T @ some
        yield pd.DataFrame({"block": list(sums), "stats": [v.ravel().tolist() for v in sums.values()]})

    return run


def moments(data: DataFrame, label: str, terms: list[str], fold: str | None) -> Moments:
    """Two small aggregations: overall means, then per-fold shifted moments."""
    means = data.agg(*[F.avg(t).alias(f"m{i}") for i, t in enumerate(terms)], F.avg(label).alias("my")).first()
    shift = np.array([means[f"m{i}"] or 0.0 for i in range(len(terms))], dtype=float)
    yshift = float(means["my"] or 0.0)
    p = len(terms)
    # A missing value adds nothing to a sum.
    xs = [F.coalesce(F.col(t) - F.lit(float(shift[i])), F.lit(0.0)).alias(f"x{i}") for i, t in enumerate(terms)]
    y = F.coalesce(F.col(label) - F.lit(yshift), F.lit(0.0)).alias("y")
    shifted = data.select((F.col(fold) if fold else F.lit(0)).alias("fold"), F.lit(1.0).alias("one"), y, *xs)
    rows = _summed(shifted, _sum_products(["one", "y", *(f"x{i}" for i in range(p))]))
    sums = np.array([r["s"].toArray() for r in rows]).reshape(len(rows), p + 2, p + 2)
    return Moments(
        folds=np.array([r["block"] for r in rows]), n=sums[:, 0, 0], sx=sums[:, 0, 2:], sy=sums[:, 0, 1],
        sxx=sums[:, 2:, 2:], sxy=sums[:, 1, 2:], syy=sums[:, 1, 1], shift=shift, yshift=yshift,
    )


def _training_sums(mo: Moments, with_folds: bool):
    """Sums over each model's training rows: one model per fold (all other
    folds) when ``with_folds``, then one model on all rows."""
    parts = []
    for arr in (mo.n, mo.sx, mo.sy, mo.sxx, mo.sxy, mo.syy):
        full = arr.sum(axis=0, keepdims=True)
        parts.append(np.concatenate([full - arr, full]) if with_folds else full)
    return parts


def _standardisation(n, sx, sxx):
    mean = sx / n[:, None]
    var = np.einsum("mii->mi", sxx) / n[:, None] - mean**2
    scale = np.einsum("mii->mi", sxx) / n[:, None]
    active = var > 1e-12 * np.maximum(scale, 1e-300)
    sd = np.sqrt(np.where(active, var, 1.0))
    return mean, sd, active


# ----------------------------------------------------------------------------
# Results.


@dataclass
class PathResult:
    """Coefficients along a penalty path for several models.

    ``coef`` is (models, steps, 1 + p) on the original scale (intercept
    first).  ``heldout_sse`` and ``heldout_n`` are (folds, steps) and (folds,)
    for the fold models, ``train_loss`` (models, steps) is the mean training
    loss.  The last model is the one fitted on all rows.
    """

    lambdas: np.ndarray
    coef: np.ndarray
    heldout_sse: np.ndarray | None
    heldout_n: np.ndarray | None
    train_loss: np.ndarray
    folds: np.ndarray | None


def _to_original(b_std, mean, sd, shift, yshift):
    """Standardised (intercept, slopes) to original-scale coefficients."""
    slopes = b_std[..., 1:] / sd
    # x' = x - shift and the standardised term is (x' - mean) / sd.
    intercept = b_std[..., 0] - np.sum(slopes * mean, axis=-1) - np.sum(slopes * shift, axis=-1) + yshift
    return np.concatenate([intercept[..., None], slopes], axis=-1)


def gaussian_path(
    data: DataFrame, label: str, terms: list[str], lambdas: np.ndarray, alpha: float,
    fold: str | None = None,
) -> PathResult:
    """Elastic-net least squares along ``lambdas``; per-fold CV when ``fold`` is given."""
    mo = moments(data, label, terms, fold)
    with_folds = fold is not None
    n, sx, sy, sxx, sxy, syy = _training_sums(mo, with_folds)
    M, p = sx.shape
    mean, sd, active = _standardisation(n, sx, sxx)
    ybar = sy / n
    cxx = sxx / n[:, None, None] - mean[:, :, None] * mean[:, None, :]
    cxy = sxy / n[:, None] - mean * ybar[:, None]
    R = cxx / (sd[:, :, None] * sd[:, None, :])
    r = cxy / sd
    R = np.where(active[:, :, None] & active[:, None, :], R, 0.0)
    r = np.where(active, r, 0.0)
    cyy = syy / n - ybar**2
    b = np.zeros((M, p))
    coefs = np.zeros((M, len(lambdas), p + 1))
    loss = np.zeros((M, len(lambdas)))
    K = len(mo.folds) if with_folds else 0
    sse = np.zeros((K, len(lambdas))) if with_folds else None
    pen = np.ones(p)
    for li, lam in enumerate(lambdas):
        b = solve_quadratic(R, r, b, float(lam), alpha, pen, active)
        b = np.where(np.abs(b) < _ZERO_SLOPE, 0.0, b)
        loss[:, li] = 0.5 * (cyy - 2 * np.sum(r * b, 1) + np.einsum("mi,mij,mj->m", b, R, b))
        # The standardised terms are centred, so the intercept is the mean of y'.
        slopes = np.where(active, b / sd, 0.0)
        b0 = ybar - np.sum(slopes * mean, axis=1)
        coefs[:, li, 0] = b0 - np.sum(slopes * mo.shift, axis=1) + mo.yshift
        coefs[:, li, 1:] = slopes
        if with_folds:
            for k in range(K):
                # Held-out squared error of fold model k on fold k, in shifted units.
                bk, sk = b0[k], slopes[k]
                sse[k, li] = (
                    mo.syy[k] - 2 * bk * mo.sy[k] - 2 * sk @ mo.sxy[k] + bk * bk * mo.n[k]
                    + 2 * bk * (sk @ mo.sx[k]) + sk @ mo.sxx[k] @ sk
                )
    return PathResult(
        lambdas=np.asarray(lambdas), coef=coefs, heldout_sse=sse,
        heldout_n=mo.n.copy() if with_folds else None, train_loss=loss,
        folds=mo.folds if with_folds else None,
    )


# ----------------------------------------------------------------------------
# Binomial: passes over the data.

_CELLS = 131_072  # rows times models evaluated at a time, so that they stay in the processor's cache
_BLOCK = 16_384  # sums that travel together


def _make_pass(terms, label, fold, shift, betas, curved, parts, model_folds):
    """mapInPandas function: the partial sums of a task, in blocks.

    For each model m (trained on rows whose fold differs from
    ``model_folds[m]``; -1 means all rows): loss, gradient (d), held-out squared
    error and held-out rows.  Then, for the models marked in ``curved`` only, the
    upper triangle of the Hessian.  With ``parts``, a list of folds, every model
    is summed over the rows of each of them instead, one fold after another.
    """
    betas, curved, model_folds = np.asarray(betas, dtype=float), np.asarray(curved), np.asarray(model_folds)
    M, d = betas.shape
    above = np.triu_indices(d)
    step = max(64, _CELLS // M)

    def add(first, second, Xa, y, train):
        E = Xa @ betas.T
        small = np.exp(-np.abs(E))
        P = np.where(E >= 0.0, 1.0, small) / (1.0 + small)
        R = P - y[:, None]
        loss = np.maximum(E, 0.0) + np.log(1.0 + small) - y[:, None] * E
        W = (P * (1.0 - P))[:, curved] if curved.any() else None
        if train is not None:
            held = R * (1.0 - train)
            first[:, -2] += np.einsum("nm,nm->m", held, held)
            first[:, -1] += len(y) - train.sum(axis=0)
            R, loss = R * train, loss * train
            W = None if W is None else W * train[:, curved]
        first[:, 0] += loss.sum(axis=0)
        first[:, 1:1 + d] += R.T @ Xa
        if train is None:
            first[:, -2] += np.einsum("nm,nm->m", R, R)
            first[:, -1] += len(y)
        if W is not None:
            second += W.T @ (Xa[:, above[0]] * Xa[:, above[1]])

    def run(batches):
        sets = len(parts) if parts else 1
        first, second = np.zeros((sets, M, d + 3)), np.zeros((sets, int(curved.sum()), len(above[0])))
        for pdf in batches:
            X = np.concatenate([np.ones((len(pdf), 1)), pdf[terms].to_numpy(dtype=float) - shift], axis=1)
            y = pdf[label].to_numpy(dtype=float)
            f = pdf[fold].to_numpy() if fold else np.zeros(len(pdf), dtype=int)
            for k in range(sets):
                rows = np.flatnonzero(f == parts[k]) if parts else np.arange(len(pdf))
                for lo in range(0, len(rows), step):
                    some = rows[lo:lo + step]
                    train = None if parts else (f[some, None] != model_folds).astype(float)
                    add(first[k], second[k], X[some], y[some], train)
        flat = np.concatenate([first.ravel(), second.ravel()])
        starts = range(0, len(flat), _BLOCK)
        yield pd.DataFrame({"block": range(len(starts)), "stats": [flat[at:at + _BLOCK].tolist() for at in starts]})

    return run


def _binomial_pass(data, terms, label, fold, shift, betas, curved, parts, model_folds):
    """The sums of ``_make_pass`` over all rows: (sets, models, d + 3) and, for curved models, their Hessians."""
    run = _make_pass(terms, label, fold, shift, betas, curved, parts, model_folds)
    flat = np.concatenate([r["s"].toArray() for r in _summed(data, run)])
    M, d = betas.shape
    sets, n = len(parts) if parts else 1, int(np.sum(curved))
    cut = sets * M * (d + 3)
    H = np.zeros((sets, n, d, d))
    above = np.triu_indices(d)
    H[:, :, above[0], above[1]] = H[:, :, above[1], above[0]] = flat[cut:].reshape(sets, n, len(above[0]))
    return flat[:cut].reshape(sets, M, d + 3), H


def binomial_path(
    data: DataFrame, label: str, terms: list[str], lambdas: np.ndarray, alpha: float,
    fold: str | None = None, tol: float = 1e-8, max_passes: int = 200,
) -> PathResult:
    """Penalised logistic regression at every penalty of ``lambdas``.

    Models advance together: each pass over the data evaluates every model that
    has not converged, first those on all rows (typically ten to twenty passes),
    then the fold models, which start from these solutions.  One pass gives
    gradient and Hessian of all fold models there, as the sums over all rows less
    those over the fold.  Their Hessian is then kept while the steps shrink fast.
    Raises RuntimeError, naming fold and penalty, if a model has not converged
    after ``max_passes``.
    """
    data = data.select(*([fold] if fold else []), label, *terms)
    mo = moments(data, label, terms, fold)
    with_folds = fold is not None
    n_f, sx_f, sy_f, sxx_f, _, _ = _training_sums(mo, with_folds)
    F_models = n_f.shape[0]  # fold models (+ the all-rows model)
    p = len(terms)
    d = p + 1
    L = len(lambdas)
    fold_ids = list(mo.folds) if with_folds else []
    K = len(fold_ids)
    mean_f, sd_f, active_tf = _standardisation(n_f, sx_f, sxx_f)
    fold_of = np.array(fold_ids + [-1])  # per fold model
    # Flatten (fold model, penalty) into models, penalty fastest.
    n, mean, sd, active_t = (np.repeat(a, L, axis=0) for a in (n_f, mean_f, sd_f, active_tf))
    model_folds = np.repeat(fold_of, L)
    lam = np.tile(np.asarray(lambdas, dtype=float), F_models)
    M = n.shape[0]
    active = np.concatenate([np.ones((M, 1), dtype=bool), active_t], axis=1)
    A = np.zeros((M, d, d))
    A[:, 0, 0] = 1.0
    A[:, 1:, 0] = -mean / sd
    idx = np.arange(p)
    A[:, 1 + idx, 1 + idx] = 1.0 / sd
    ybar = np.clip(np.repeat((sy_f + mo.yshift * n_f) / n_f, L), 1e-9, 1 - 1e-9)
    penalised = np.concatenate([[0.0], np.ones(p)])

    def shifted_betas(theta):
        slopes = np.where(active_t, theta[:, 1:] / sd, 0.0)
        b0 = theta[:, 0] - np.sum(slopes * mean, axis=1)
        return np.concatenate([b0[:, None], slopes], axis=1)

    def standardised(which, curved, sums, hessians):
        """Mean loss, gradient and (of curved models) Hessian on standardised terms; held-out error and rows."""
        nn, Aw = n[which], A[which]
        g_std = np.einsum("mij,mj->mi", Aw, sums[:, 1:1 + d] / nn[:, None])
        Ac = Aw[curved]
        H_std = Ac @ (hessians / nn[curved, None, None]) @ Ac.transpose(0, 2, 1)
        return sums[:, 0] / nn, g_std, H_std, sums[:, -2], sums[:, -1]

    def stats_for(theta, which, curved):
        betas = shifted_betas(theta)[which]
        sums, hessians = _binomial_pass(data, terms, label, fold, mo.shift, betas, curved, None, model_folds[which])
        return standardised(which, curved, sums[0], hessians[0])

    def stats_of_folds(betas):
        """The same for all fold models, where those of one penalty share their coefficients."""
        sums, hessians = _binomial_pass(data, terms, label, fold, mo.shift, betas, np.ones(L, dtype=bool), fold_ids, np.full(L, -1))
        rest = sums.sum(axis=0) - sums
        rest[:, :, -2:] = sums[:, :, -2:]
        every = np.ones(K * L, dtype=bool)
        return standardised(np.arange(K * L), every, rest.reshape(K * L, -1), (hessians.sum(axis=0) - hessians).reshape(K * L, d, d))

    def objective(loss, theta, lams):
        s = theta[:, 1:]
        return loss + lams * (alpha * np.abs(s).sum(1) + 0.5 * (1 - alpha) * (s * s).sum(1))

    theta = np.zeros((M, d))
    theta[:, 0] = np.log(ybar / (1 - ybar))
    done = np.zeros(M, dtype=bool)
    loss, sse, hn, g, H = np.zeros(M), np.zeros(M), np.zeros(M), np.zeros((M, d)), np.zeros((M, d, d))

    def advance(some: np.ndarray, keep: bool) -> None:
        """Newton steps from the sums at ``theta``; with ``keep``, a new Hessian only where steps shrink slowly."""
        last = np.full(M, np.inf)
        for _ in range(max_passes):
            todo = some[~done[some]]
            if len(todo) == 0:
                break
            c = np.einsum("mij,mj->mi", H[todo], theta[todo]) - g[todo]
            prop = solve_quadratic(H[todo], c, theta[todo], lam[todo], alpha, penalised, active[todo])
            step = np.max(np.abs(prop - theta[todo]), axis=1)
            finished = step < tol
            done[todo[finished]] = True
            todo, prop, step = todo[~finished], prop[~finished], step[~finished]
            if len(todo) == 0:
                break
            curved = np.full(len(todo), not keep) | (step > _SHRINK * last[todo])
            last[todo] = step
            f_old = objective(loss[todo], theta[todo], lam[todo])
            trial = prop.copy()
            pending = np.arange(len(todo))
            for _half in range(40):
                ids = todo[pending]
                s_loss, s_g, s_H, s_sse, s_hn = stats_for(_place(theta, ids, trial[pending]), ids, curved[pending])
                f_new = objective(s_loss, trial[pending], lam[ids])
                worse = f_new > f_old[pending] + 1e-13 * np.maximum(np.abs(f_old[pending]), 1.0)
                good = pending[~worse]
                gi = todo[good]
                theta[gi] = trial[good]
                loss[gi], g[gi], sse[gi], hn[gi] = s_loss[~worse], s_g[~worse], s_sse[~worse], s_hn[~worse]
                H[ids[curved[pending] & ~worse]] = s_H[~worse[curved[pending]]]
                pending = pending[worse]
                if len(pending) == 0:
                    break
                trial[pending] = 0.5 * (theta[todo[pending]] + trial[pending])
            if len(pending):
                raise RuntimeError(f"no step improves the model of {_names(todo[pending[0]], model_folds, lam)}")

    whole, parts = np.arange(M - L, M), np.arange(M - L)
    loss[whole], g[whole], H[whole], sse[whole], hn[whole] = stats_for(theta, whole, np.ones(L, dtype=bool))
    advance(whole, keep=False)
    if len(parts) and done[whole].all():
        start = np.tile(shifted_betas(theta)[whole], (K, 1))
        theta[parts, 1:] = np.where(active_t[parts], start[:, 1:] * sd[parts], 0.0)
        theta[parts, 0] = start[:, 0] + np.sum(np.where(active_t[parts], start[:, 1:], 0.0) * mean[parts], axis=1)
        if (active_tf == active_tf[-1]).all():
            found = stats_of_folds(start[:L])
        else:  # a term that is constant without some fold has no slope there
            found = stats_for(theta, parts, np.ones(len(parts), dtype=bool))
        loss[parts], g[parts], H[parts], sse[parts], hn[parts] = found
        advance(parts, keep=True)
    if not done.all():
        raise RuntimeError(f"after {max_passes} passes, {_names(np.flatnonzero(~done)[0], model_folds, lam)} has not converged")
    theta = np.where(np.abs(theta) < _ZERO_SLOPE, np.where(penalised > 0, 0.0, theta), theta)
    coef = _to_original(theta, mean, sd, mo.shift, 0.0)
    coef[:, 1:] = np.where(active_t, coef[:, 1:], 0.0)
    coef = coef.reshape(F_models, L, d)
    losses = loss.reshape(F_models, L)
    heldout = sse.reshape(F_models, L)[:K] if with_folds else None
    held_n = hn.reshape(F_models, L)[:K, 0] if with_folds else None
    return PathResult(
        lambdas=np.asarray(lambdas), coef=coef, heldout_sse=heldout, heldout_n=held_n,
        train_loss=losses, folds=mo.folds if with_folds else None,
    )


def _names(model: int, model_folds: np.ndarray, lam: np.ndarray) -> str:
    fold = model_folds[model]
    return f"{'all rows' if fold < 0 else f'fold {fold}'}, penalty {lam[model]:.6g}"


def _place(theta: np.ndarray, ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = theta.copy()
    out[ids] = values
    return out


# ----------------------------------------------------------------------------
# Cross-validation curve.


def cv_curve(result: PathResult) -> dict[str, np.ndarray]:
    """cv_mean, cv_se, is_min, is_1se per step from held-out errors.

    cv_mean is the fold-size-weighted mean of fold errors; cv_se the square
    root of their weighted variance over (folds - 1).  is_min marks the
    largest penalty with the smallest mean; is_1se the largest penalty whose
    mean is within one standard error of that minimum.
    """
    sse, nk = result.heldout_sse, result.heldout_n
    K = sse.shape[0]
    err = sse / np.maximum(nk[:, None], 1.0)
    w = nk / nk.sum()
    mean = (w[:, None] * err).sum(axis=0)
    var = (w[:, None] * (err - mean[None, :]) ** 2).sum(axis=0)
    se = np.sqrt(var / max(K - 1, 1))
    order = np.argsort(-result.lambdas, kind="stable")
    best = min(order, key=lambda i: (mean[i], -result.lambdas[i]))
    limit = mean[best] + se[best]
    within = [i for i in order if mean[i] <= limit]
    one_se = max(within, key=lambda i: result.lambdas[i])
    is_min = np.zeros(len(mean), dtype=bool)
    is_1se = np.zeros(len(mean), dtype=bool)
    is_min[best] = True
    is_1se[one_se] = True
    return {"cv_mean": mean, "cv_se": se, "is_min": is_min, "is_1se": is_1se}
