"""Nearest neighbours within a class, exact or approximate, without all pairs.

The oversampler needs, for every minority row, its k nearest class-mates by
plain Euclidean distance.  The exact search works in three steps:

1. **Sites.**  Identical points are merged into one site carrying its
   multiplicity and its k + 1 smallest ids (a window top-k, which Spark limits
   on the map side).  A hot point shared by many rows is one site.
2. **Blocks.**  Sites are cut into blocks of bounded size that lie close
   together.  Counting multiplicities, the distance at which a site's own block
   reaches k points is an upper bound ``r`` on its k-th neighbour distance.
3. **Look-up.**  Each site visits the blocks whose bounding box lies within its
   ``r``; no other block can hold a true neighbour.  Only neighbours leave a
   block, so what is shuffled grows with the sites and not with the pairs.

The approximate search compares each site with those a few places away along
some projections.  Ties in distance are broken by neighbour id everywhere.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLACK = 1e-9  # relative, for bounds
_ROUNDING = 1e-13  # of squared distances by matrix products, relative to the squared norms
_PARTS = 8  # parts that an oversized block is cut into at once
_CUTS = 60  # times that a block is cut at most; only points that hardly differ need many
_CHUNK = 1024  # sites compared with a block at a time
_VISITS = 65_536  # about how many visits to a block one task handles


def _sites(points: DataFrame, key: str, k: int) -> DataFrame:
    """Identical points merged: site (the coordinates), mult, ids (k + 1 smallest)."""
    w = Window.partitionBy("x").orderBy(key)
    smallest = (
        points.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k + 1)
        .groupBy("x")
        .agg(F.array_sort(F.collect_list(F.col(key))).alias("ids"))
    )
    mult = points.groupBy("x").agg(F.count(F.lit(1)).alias("mult"))
    return smallest.join(mult, "x").withColumn("site", F.col("ids")[0])


def _directions(
    sites: DataFrame, dims: int, extra_random: int, seed: int, principal: int = 2
) -> list[np.ndarray]:
    """The ``principal`` leading principal directions of the sites, plus seeded random ones."""
    x = F.col("x")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(dims)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(dims) for j in range(i, dims)]
    r = sites.agg(*aggs).first()
    n = max(int(r["n"]), 1)
    mean = np.array([(r[f"s{i}"] or 0.0) / n for i in range(dims)])
    cov = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            cov[i, j] = cov[j, i] = (r[f"p{i}_{j}"] or 0.0) / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    dirs = [vecs[:, order[min(i, dims - 1)]] for i in range(max(principal, 2))]
    rng = random.Random(seed)
    for _ in range(extra_random):
        v = np.array([rng.gauss(0.0, 1.0) for _ in range(dims)])
        dirs.append(v / (np.linalg.norm(v) or 1.0))
    return [d / (np.linalg.norm(d) or 1.0) for d in dirs]


def _project(direction: np.ndarray) -> Column:
    total = F.lit(0.0)
    for i, w in enumerate(direction):
        if w != 0.0:
            total = total + F.lit(float(w)) * F.col("x")[i]
    return total


def _nearest_lists(pairs: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Per site, the k + 1 nearest (distance, id) entries.

    ``pairs`` holds (site, other, d) with other != site; the site's own ids
    are added at distance 0.
    """
    ids = sites.select(F.col("site").alias("other"), F.col("ids").alias("_ids"))
    own = sites.select("site", F.lit(0.0).alias("d"), F.col("ids").alias("_ids"))
    entries = pairs.join(ids, "other").select("site", "d", "_ids").unionByName(own).select("site", "d", F.explode("_ids").alias("nid"))
    w = Window.partitionBy("site").orderBy("d", "nid")
    return (
        entries.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k + 1)
        .groupBy("site")
        .agg(F.array_sort(F.collect_list(F.struct("d", "nid"))).alias("near"))
    )


def _per_point(points: DataFrame, site_of: DataFrame, lists: DataFrame, key: str, k: int) -> DataFrame:
    """Each point's k nearest other points from its site's list."""
    joined = points.join(site_of, "x").join(lists, "site")
    mine = F.filter(F.col("near"), lambda e: e["nid"] != F.col(key))
    top = F.slice(mine, 1, k)
    return joined.select(key, F.posexplode(top).alias("_p", "_e")).select(
        F.col(key).alias("contact_id"),
        (F.col("_p") + 1).cast("int").alias("rank"),
        F.col("_e.nid").alias("neighbour_id"),
        F.col("_e.d").alias("distance"),
    )


def _prepared(points: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return points.select(
        F.col(key), F.array(*[F.col(c).cast("double") for c in columns]).alias("x")
    )


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of the points of ``a`` to those of ``b``, row by row."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += (a[:, i] - b[:, i]) ** 2
    return np.sqrt(total)


def _nearest_pairs(row: np.ndarray, other: np.ndarray, d: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` nearest entries of each row, ties by id."""
    order = np.lexsort((other, d, row))
    row = row[order]
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else row
    rank = np.arange(len(row)) - np.repeat(first, np.diff(np.r_[first, len(row)]))
    return order[rank < n]


def _cuts(block: dict, size: int, dims: int) -> tuple[int, list[float]]:
    """The coordinate in which a block is widest, and where to cut it into near-equal parts."""
    width = [(block[f"q{i}"][-1] - block[f"q{i}"][0], block[f"hi{i}"] - block[f"lo{i}"]) for i in range(dims)]
    axis = max(range(dims), key=width.__getitem__)
    parts = min(_PARTS, math.ceil(block["n"] / size))
    places = {block[f"q{axis}"][round(_PARTS * j / parts) - 1] for j in range(1, parts)}
    return axis, sorted(c for c in places if c < block[f"hi{axis}"]) or [block[f"mean{axis}"]]


def _blocks(sites: DataFrame, dims: int, size: int) -> tuple[DataFrame, list[dict]]:
    """``sites`` with a ``block`` of about ``size`` sites at most, and each block's bounding box."""
    shares = [j / _PARTS for j in range(1, _PARTS)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(dims):
        x = F.col("x")[i]
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"mean{i}"), F.percentile_approx(x, shares, 200).alias(f"q{i}")]
    placed, free, done = sites.withColumn("block", F.lit(0)), 1, {}
    for level in range(_CUTS + 1):
        fresh = placed.where(~F.col("block").isin(list(done))) if done and level else placed
        found = [r.asDict() for r in fresh.groupBy("block").agg(*aggs).collect()]
        large = [b for b in found if b["n"] > size and level < _CUTS]
        done |= {b["block"]: b for b in found if b not in large}
        if not large:
            break
        rows = []
        for b in large:
            axis, cuts = _cuts(b, size, dims)
            rows.append((b["block"], axis, cuts, free))
            free += len(cuts) + 1
        cut = sites.sparkSession.createDataFrame(rows, "block int, _axis int, _cuts array<double>, _first int")
        part = F.col("_first") + F.size(F.filter("_cuts", lambda c: F.col("x")[F.col("_axis")] > c))
        placed = placed.join(F.broadcast(cut), "block", "left").withColumn("block", F.coalesce(part, "block")).drop("_axis", "_cuts", "_first")
    return placed, list(done.values())


def _squares(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all points of ``a`` to all of ``b``, and how far each row may be off."""
    na, nb = (a * a).sum(1), (b * b).sum(1)
    return na[:, None] + nb - 2.0 * (a @ b.T), _ROUNDING * (na + nb.max())


def _visits(boxes: list[dict], dims: int, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For the sites of one block: the bound ``r`` and the blocks to visit."""
    names = np.array([b["block"] for b in boxes])
    lo, hi = (np.array([[b[f"{end}{i}"] for i in range(dims)] for b in boxes]) for end in ("lo", "hi"))

    def bounds(x: np.ndarray, mult: np.ndarray) -> np.ndarray:
        x, r = x - x.mean(0), np.full(len(x), np.inf)
        for at in range(0, len(x), _CHUNK):
            d, off = _squares(x[at:at + _CHUNK], x)
            mine = np.arange(len(d))
            d[mine, at + mine] = -np.inf
            near = np.argpartition(d, min(k, len(x) - 1), axis=1)[:, :k + 1]
            near = np.take_along_axis(near, np.take_along_axis(d, near, 1).argsort(1), 1)
            reached = mult[near].cumsum(1) > k  # the point itself is one of them
            far = np.take_along_axis(d, near, 1)[mine, reached.argmax(1)]
            r[at + mine[reached.any(1)]] = np.where(far == -np.inf, 0.0, np.sqrt(np.maximum(far, 0.0) + off))[reached.any(1)]
        return r * (1 + _SLACK)

    def run(part: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(part["x"])
        r = bounds(x, part["mult"].to_numpy())
        apart = np.maximum(np.maximum(lo - x.max(0), x.min(0) - hi), 0.0)
        near = np.flatnonzero(np.sqrt((apart**2).sum(1)) <= r.max())
        within = np.zeros((len(x), len(near)), dtype=bool)
        for j, b in enumerate(near):
            apart = np.maximum(np.maximum(lo[b] - x, x - hi[b]), 0.0)
            within[:, j] = np.sqrt((apart**2).sum(1)) <= r
        return pd.DataFrame({"site": part["site"], "x": part["x"], "r": r, "blocks": [names[near[w]] for w in within]})

    return run


def _look_up(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For the visitors of one block: up to k + 1 sites in it that lie within ``r``."""
    def run(visitors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
        if len(visitors):
            x, y = np.stack(visitors["x"]), np.stack(block["x"])
            site, other, r = visitors["site"].to_numpy(), block["site"].to_numpy(), visitors["r"].to_numpy()
            middle = y.mean(0)
            for at in range(0, len(x), _CHUNK):
                squares, off = _squares(x[at:at + _CHUNK] - middle, y - middle)
                i, j = np.nonzero(squares <= (r[at:at + _CHUNK] ** 2 + off)[:, None])
                i += at
                i, j = i[site[i] != other[j]], j[site[i] != other[j]]
                d = _distances(x[i], y[j])
                best = _nearest_pairs(i, other[j], d, k + 1)
                found.append((site[i[best]], other[j[best]], d[best]))
        return pd.DataFrame(dict(zip(("site", "other", "d"), map(np.concatenate, zip(*found)))))

    return run


def exact_neighbours(
    points: DataFrame, key: str, columns: list[str], k: int, sites_per_bucket: int = 2048
) -> DataFrame:
    """contact_id, rank, neighbour_id, distance: the k nearest other points, exactly."""
    dims = len(columns)
    if k <= 0:
        return points.sparkSession.createDataFrame(
            [], "contact_id bigint, rank int, neighbour_id bigint, distance double"
        )
    pts = _prepared(points, key, columns)
    # Checkpoints cut the lineage of the intermediate site tables, so later
    # steps plan against their real sizes and survive lost executors.
    sites = _sites(pts, key, k).checkpoint(eager=True)
    placed, boxes = _blocks(sites.select("site", "x", "mult"), dims, sites_per_bucket)
    tasks = max(1, len(boxes))
    bounded = placed.repartition(tasks, "block").groupBy("block").applyInPandas(
        _visits(boxes, dims, k), "site bigint, x array<double>, r double, blocks array<int>"
    ).checkpoint(eager=True)
    # A block that very many sites visit is handled by several tasks.
    visits = bounded.select("site", "x", "r", F.explode("blocks").alias("block"))
    shares = F.broadcast(visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / _VISITS).cast("int").alias("_shares")))
    visitors = visits.join(shares, "block").withColumn("share", F.pmod(F.hash("site"), "_shares")).drop("_shares")
    hosts = placed.join(shares, "block").select("block", "site", "x", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("share"))
    visitors, hosts = (df.repartition(tasks, "block", "share").groupBy("block", "share") for df in (visitors, hosts))
    pairs = visitors.cogroup(hosts).applyInPandas(_look_up(k), "site bigint, other bigint, d double")
    return _per_point(pts, sites.select("x", "site"), _nearest_lists(pairs, sites, k), key, k)


def _beside(reach: int, nearest: int | None) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For one bucket of a projection: the sites at most ``reach`` places from each, or the ``nearest`` of them."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["at", "site"], ignore_index=True)
        site, own = part["site"].to_numpy(), (part["_own"] == part["bucket"]).to_numpy()
        x = np.stack(part["x"]) if nearest else None
        found = []
        for lo in range(0, len(part), _CHUNK):
            i = np.repeat(np.arange(lo, min(lo + _CHUNK, len(part))), 2 * reach + 1)
            j = i + np.tile(np.arange(-reach, reach + 1), len(i) // (2 * reach + 1))
            real = (i != j) & (j >= 0) & (j < len(part)) & own[i]
            i, j = i[real], j[real]
            if nearest:
                d = _distances(x[i], x[j])
                best = _nearest_pairs(i, site[j], d, nearest)
                found.append((site[i[best]], site[j[best]], d[best]))
            else:
                found.append((site[i], site[j]))
        return pd.DataFrame(dict(zip(("site", "other", "d"), map(np.concatenate, zip(*found)))))

    return run


def _window_candidates(proj: DataFrame, lines: list[str], reach: int, sites_per_bucket: int, nearest: int | None = None) -> DataFrame:
    """Distinct pairs (site, other) at most ``reach`` places apart along any of the projections.

    With ``nearest``, only so many of each site along each projection, with their
    distance ``d``; ``proj`` then holds the coordinates ``x``.

    Each projection is cut into quantile buckets of about ``sites_per_bucket``
    sites, so no task sorts a whole class.  The outermost ``reach`` sites of a
    bucket also stand in the bucket beside it, so no pair is lost at an edge.
    """
    buckets = max(1, math.ceil(proj.count() / max(sites_per_bucket, 2 * reach)))
    shares = [j / buckets for j in range(1, buckets)]
    cuts = proj.agg(*[F.percentile_approx(c, shares, max(10_000, 20 * buckets)) for c in lines]).first() if shares else [[]] * len(lines)
    splits = [[-math.inf, *(sorted(set(c or [])) or [0.0]), math.inf] for c in cuts]
    cut = Bucketizer(inputCols=lines, outputCols=[f"_{c}" for c in lines], splitsArray=splits).transform(proj)
    places = [
        F.struct(F.lit(i).alias("line"), F.col(f"_{c}").cast("int").alias("bucket"), F.col(c).alias("at"))
        for i, c in enumerate(lines)
    ]
    bucket = Window.partitionBy("line", "bucket")
    order = bucket.orderBy("at", "site")
    more = ["x"] if nearest else []
    placed = cut.select("site", *more, F.explode(F.array(*places)).alias("_p")).select("site", *more, "_p.*")
    placed = placed.withColumns({"_rank": F.row_number().over(order), "_size": F.count(F.lit(1)).over(bucket)})
    stands = F.array_compact(F.array(
        F.col("bucket"),
        F.when(F.col("_rank") <= reach, F.col("bucket") - 1),
        F.when(F.col("_rank") > F.col("_size") - reach, F.col("bucket") + 1),
    ))
    dealt = placed.select("site", *more, "line", "at", F.col("bucket").alias("_own"), F.explode(stands).alias("bucket"))
    tasks = len(lines) * buckets
    pairs = dealt.repartition(tasks, "line", "bucket").groupBy("line", "bucket").applyInPandas(
        _beside(reach, nearest), "site bigint, other bigint" + (", d double" if nearest else "")
    )
    return pairs.distinct()


def approximate_neighbours(
    points: DataFrame, key: str, columns: list[str], k: int, seed: int = 0,
    principal: int = 6, extra_directions: int = 4, reach: int | None = None,
    sites_per_bucket: int = 65_536,
) -> DataFrame:
    """Up to k near neighbours per point, from projection-order candidates only.

    Candidates are the sites within ``reach`` places along each of the
    leading principal and a few seeded random directions; their exact
    distances are ranked.  Work per point is bounded by
    2 x ``reach`` x directions, whatever the class size.
    """
    dims = len(columns)
    if k <= 0:
        return points.sparkSession.createDataFrame(
            [], "contact_id bigint, rank int, neighbour_id bigint, distance double"
        )
    reach = reach or 8 * k
    pts = _prepared(points, key, columns)
    sites = _sites(pts, key, k).checkpoint(eager=True)
    dirs = _directions(sites, dims, extra_directions, seed, principal)
    proj = sites.select("site", "x", *[_project(d).alias(f"p{i}") for i, d in enumerate(dirs)])
    pairs = _window_candidates(proj, [f"p{i}" for i in range(len(dirs))], reach, sites_per_bucket, nearest=k + 1)
    return _per_point(pts, sites.select("x", "site"), _nearest_lists(pairs, sites, k), key, k)
