import math
import random

import pytest

from donorcast.operators.neighbours import _blocks, _window_candidates, approximate_neighbours, exact_neighbours
from donorcast.operators.sampling import assign_folds, stratified_split
from donorcast.operators.smote import smote


def test_split_exact_counts(spark):
    rows = [(i, 1 if i < 10 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "contact_id bigint, will_donate int")
    out = stratified_split(df, ["will_donate"], "contact_id", "0.8", 7, "s")
    counts = {(r[0], r[1]): r[2] for r in out.groupBy("will_donate", "in_train").count().collect()}
    assert counts[(0, True)] == 72 and counts[(1, True)] == 8


def test_split_half_to_even_per_stratum(spark):
    rows = [(i, 1.0) for i in range(1)] + [(100 + i, 2.0) for i in range(5)] + [(200 + i, 3.0) for i in range(15)]
    df = spark.createDataFrame(rows, "contact_id bigint, final_amount double")
    out = stratified_split(df, ["final_amount"], "contact_id", "0.7", 7, "a")
    got = {r[0]: r[1] for r in out.where("in_train").groupBy("final_amount").count().collect()}
    assert got == {1.0: 1, 2.0: 4, 3.0: 10}


def test_split_unstratified_floor(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(11)], "contact_id bigint, final_amount double")
    out = stratified_split(df, None, "contact_id", "0.7", 7, "a", unstratified_floor=True)
    assert out.where("in_train").count() == 7


def test_split_ignores_order_and_partitioning(spark):
    rows = [(i, i % 3) for i in range(500)]
    a = spark.createDataFrame(rows, "contact_id bigint, will_donate int")
    b = spark.createDataFrame(list(reversed(rows)), "contact_id bigint, will_donate int").repartition(7)
    pick = lambda df: sorted(r[0] for r in stratified_split(df, ["will_donate"], "contact_id", "0.8", 3, "s")
                             .where("in_train").select("contact_id").collect())
    assert pick(a) == pick(b)


def test_folds_near_equal(spark):
    df = spark.createDataFrame([(i,) for i in range(103)], "contact_id bigint")
    sizes = sorted(r[1] for r in assign_folds(df, ["contact_id"], 10, 1).groupBy("fold").count().collect())
    assert len(sizes) == 10 and sizes[-1] - sizes[0] <= 1 and sum(sizes) == 103


def _brute(points, k):
    out = {}
    for cid, x in points:
        d = sorted(
            (math.sqrt(sum((a - b) ** 2 for a, b in zip(x, y))), oid) for oid, y in points if oid != cid
        )
        out[cid] = d[:k]
    return out


def _points(seed):
    rng = random.Random(seed)
    pts = []
    for i in range(60):
        pts.append((i, [float(rng.randint(0, 3)), rng.choice([0.0, 5.0, 50.0]), rng.random()]))
    # Exact duplicates and a hot point shared by many rows.
    for i in range(60, 90):
        pts.append((i, [1.0, 5.0, 0.25]))
    pts.append((90, [1000.0, 0.0, 0.0]))
    return pts


@pytest.mark.parametrize("k,per_bucket", [(1, 4096), (5, 4096), (5, 8), (3, 2)])
def test_exact_neighbours_match_brute_force(spark, k, per_bucket):
    pts = _points(3)
    df = spark.createDataFrame([(c, *x) for c, x in pts], "contact_id bigint, a double, b double, c double")
    got = exact_neighbours(df, "contact_id", ["a", "b", "c"], k, sites_per_bucket=per_bucket).collect()
    want = _brute(pts, k)
    by = {}
    for r in got:
        by.setdefault(r["contact_id"], []).append((r["rank"], r["distance"], r["neighbour_id"]))
    assert set(by) == set(want)
    for cid, rows in by.items():
        rows.sort()
        assert [n for _, _, n in rows] == [n for _, n in want[cid]]
        for (_, d, _), (wd, _) in zip(rows, want[cid]):
            assert d == pytest.approx(wd, abs=1e-9)


def test_line_example(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 3.0), (4, 7.0)], "contact_id bigint, x double")
    got = {r[0]: r[1] for r in exact_neighbours(df, "contact_id", ["x"], 1).select("contact_id", "neighbour_id").collect()}
    assert got == {1: 2, 2: 1, 3: 2, 4: 3}


@pytest.mark.parametrize("per_bucket", [4096, 16])
def test_approximate_recall(spark, per_bucket):
    pts = _points(5)
    df = spark.createDataFrame([(c, *x) for c, x in pts], "contact_id bigint, a double, b double, c double")
    got = approximate_neighbours(df, "contact_id", ["a", "b", "c"], 5, sites_per_bucket=per_bucket).collect()
    want = _brute(pts, 5)
    # Neighbours no further than the true fifth count, so ties may swap but not stand in for others.
    hits = sum(r["distance"] <= want[r["contact_id"]][-1][0] + 1e-9 for r in got)
    assert len({(r["contact_id"], r["neighbour_id"]) for r in got}) == len(got)
    assert hits / (5 * len(pts)) >= 0.9


def test_approximate_recall_on_campaign_rows(spark, mid_dir):
    from donorcast.plans import models

    exact = models.minority_neighbours(spark, mid_dir)
    near = models.approx_minority_neighbours(spark, mid_dir)
    assert near.join(exact, ["contact_id", "neighbour_id"]).count() >= 0.9 * exact.count()


def test_no_neighbour_is_lost_between_buckets(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(200)], "site bigint, p double")
    got = {tuple(r) for r in _window_candidates(df, ["p"], 3, 10).collect()}
    assert got == {(i, j) for i in range(200) for j in range(200) if 0 < abs(i - j) <= 3}


def test_smote_laws(spark):
    rows = [(i, 1, float(i), 10.0 * i) for i in [0, 1, 3, 7]] + [(100 + i, 0, float(i), 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "contact_id bigint, will_donate int, x double, y double")
    out = smote(df, "contact_id", "will_donate", ["will_donate", "x", "y"], 1, 1, 11)
    assert out.count() == 28
    assert out.where("will_donate = 1").count() == 8
    pos = {0: 0.0, 1: 1.0, 3: 3.0, 7: 7.0}
    nb = {0: 1, 1: 0, 3: 1, 7: 3}
    for r in out.where("copy = 1").collect():
        lo, hi = sorted([pos[r["contact_id"]], pos[nb[r["contact_id"]]]])
        assert lo - 1e-12 <= r["x"] <= hi + 1e-12
        assert r["y"] == pytest.approx(10 * r["x"])  # all columns move by the same share


def test_blocks_are_small_and_know_their_bounds(spark):
    rng = random.Random(1)
    rows = [(i, [float(rng.choice([0, 0, 0, 9])), rng.random(), 5.0, 0.001 * i]) for i in range(400)]
    placed, boxes = _blocks(spark.createDataFrame(rows, "site bigint, x array<double>"), 4, 32)
    members = {}
    for r in placed.collect():
        members.setdefault(r["block"], []).append(r["x"])
    assert sum(map(len, members.values())) == 400 and max(map(len, members.values())) <= 32
    assert {b["block"]: [(b[f"lo{i}"], b[f"hi{i}"]) for i in range(4)] for b in boxes} == {
        block: [(min(c), max(c)) for c in zip(*xs)] for block, xs in members.items()
    }


def test_only_the_nearest_leave_a_window(spark):
    df = spark.createDataFrame([(i, float(i), [float(i)]) for i in range(100)], "site bigint, p double, x array<double>")
    got = sorted(tuple(r) for r in _window_candidates(df, ["p"], 5, 20, nearest=2).collect())
    inner = [r for r in got if 0 < r[0] < 99]
    assert len(got) == 200 and inner == [(i, j, 1.0) for i in range(1, 99) for j in (i - 1, i + 1)]
