from donorcast.operators.approx import QUANTILES
from donorcast.plans import quality
from helpers import duck_frame


def test_reach_within_five_percent(spark, mid_dir):
    got = {r[0]: (r[1], r[2]) for r in quality.approx_campaign_reach(spark, mid_dir).collect()}
    exact = {r[0]: (r[2], r[4]) for r in quality.campaign_activity(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    ok = total = 0
    for code, (rec, giv) in exact.items():
        for est, true in zip(got[code], (rec, giv)):
            total += 1
            ok += abs(est - true) <= 0.05 * true
    assert ok / total >= 0.95


def test_quantiles_rank_error(spark, odd_dir):
    got = quality.approx_gift_quantiles(spark, odd_dir).collect()
    amounts = duck_frame(
        odd_dir,
        """SELECT upper(trim(act_type_id)) AS t, CAST(amount AS DOUBLE) AS a FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) rn FROM acts) WHERE rn = 1
           AND amount IS NOT NULL""",
    )
    assert len(got) == 2 * len(QUANTILES)
    for r in got:
        vals = sorted(amounts[amounts.t == r["act_type"]].a)
        n = len(vals)
        import math

        target = math.ceil(r["q"] * n)
        lo = vals.index(r["amount"]) + 1
        hi = n - vals[::-1].index(r["amount"])
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
