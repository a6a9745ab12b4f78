"""Bounds and laws for the approximate, sampled and model queries, checked on the odd tables."""

import math

import pytest
from pyspark.sql import functions as F

from storeline import queries as Q
from storeline import queries_sql as SQL
from tests.conftest import DATA, duck_rows

ODD = f"{DATA}/odd"


@pytest.fixture(scope="module")
def exact_events():
    return SQL.EVENTS_CTES


def test_distinct_customers_within_five_percent(spark, exact_events):
    got = {(r[0], r[1]): (r[2], r[3]) for r in Q.approx_daily_distinct_customers(spark, ODD).collect()}
    want = duck_rows(ODD, exact_events + """
        SELECT event_date, eventType, count(DISTINCT customerId), count(*) FROM ev
        WHERE event_date IS NOT NULL AND customerId IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(want)
    for d, t, customers, events in want:
        approx, n = got[(d, t)]
        assert n == events
        assert abs(approx - customers) <= 0.05 * customers


def test_quantiles_within_one_percent_of_rank(spark, exact_events):
    amounts = {}
    for d, pm, a in duck_rows(ODD, exact_events + """
            SELECT event_date, paymentMethod, amount FROM ev
            WHERE eventType = 'purchase' AND event_date IS NOT NULL AND amount IS NOT NULL"""):
        amounts.setdefault((d, pm), []).append(a)
    rows = Q.approx_purchase_amount_quantiles(spark, ODD).collect()
    assert len(rows) == len(amounts)
    for r in rows:
        xs = amounts[(r["event_date"], r["paymentMethod"])]
        n = len(xs)
        assert r["purchases"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            below = sum(x < v for x in xs)
            at_most = sum(x <= v for x in xs)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n + 1


def test_top_viewed_products_bounds(spark, exact_events):
    counts = {}
    for d, p, c in duck_rows(ODD, exact_events + """
            SELECT event_date, productId, count(*) FROM ev
            WHERE eventType = 'productView' AND event_date IS NOT NULL AND productId IS NOT NULL GROUP BY 1, 2"""):
        counts.setdefault(d, {})[p] = c
    got = {}
    for r in Q.approx_top_viewed_products(spark, ODD).collect():
        got.setdefault(r["event_date"], []).append((r["view_rank"], r["productId"], r["views"]))
    for d, per in counts.items():
        n = sum(per.values())
        rows = sorted(got[d])
        assert len(rows) == min(20, len(per)) and [x[0] for x in rows] == list(range(1, len(rows) + 1))
        for _, p, v in rows:
            assert abs(v - per[p]) <= 0.001 * n
        twentieth = sorted(per.values(), reverse=True)[min(20, len(per)) - 1]
        reported = {p for _, p, _ in rows}
        assert all(p in reported for p, c in per.items() if c > twentieth + 0.002 * n)


def test_stratified_sample_law_and_reproducibility(spark):
    f = 0.05
    a = Q.event_sample_stratified(spark, ODD, fraction=f, seed=5)
    b = Q.event_sample_stratified(spark, ODD, fraction=f, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r[0]: r[1] for r in Q.event_decode(spark, ODD).groupBy("eventType").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("eventType").count().collect()}
    for t, n in sizes.items():
        sd = math.sqrt(n * f * (1 - f))
        assert abs(kept.get(t, 0) - f * n) <= 4 * sd
    records = Q.messages(spark, ODD).select("partition", "offset")
    assert a.join(records, ["partition", "offset"], "left_anti").count() == 0


def test_kmeans_laws(spark):
    seg = Q.customer_segments_kmeans(spark, ODD)
    rfm = Q.customer_rfm(spark, ODD)
    from storeline.operators.models import rfm_features
    feats = {r["customer_id"]: (r["x1"], r["x2"], r["x3"]) for r in rfm_features(rfm).collect()}
    rows = seg.collect()
    assert len(rows) == len(feats)
    centers = {r["segment"]: (r["c1"], r["c2"], r["c3"]) for r in rows}
    assert len(centers) == 5
    members = {}
    for r in rows:
        x = feats[r["customer_id"]]
        d = {s: sum((a - b) ** 2 for a, b in zip(x, c)) for s, c in centers.items()}
        best = min(d.values())
        assert d[r["segment"]] <= best + 1e-9
        assert r["segment"] == min(s for s, v in d.items() if v <= best + 1e-12)
        members.setdefault(r["segment"], []).append(x)
    for s, xs in members.items():
        mean = [sum(v[i] for v in xs) / len(xs) for i in range(3)]
        assert all(math.isclose(m, c, rel_tol=1e-6, abs_tol=1e-9) for m, c in zip(mean, centers[s]))


def test_publish_round_trip_on_table(spark):
    from storeline.operators.events import event_decode
    decoded = Q.event_decode(spark, ODD)
    published = Q.event_publish(spark, ODD)
    back = event_decode(published.select("partition", "offset", F.col("value").cast("binary").alias("value")))
    assert back.exceptAll(decoded.filter(F.col("eventType").isNotNull())).count() == 0
    assert decoded.filter(F.col("eventType").isNotNull()).exceptAll(back).count() == 0
