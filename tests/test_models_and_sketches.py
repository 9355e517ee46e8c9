"""Queries without a single exact answer in SQL: checked against brute
force, error bounds, exact round trips or held-out accuracy."""

from __future__ import annotations

import collections
import datetime
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake import catalog
from shoplake.operators import baskets, cleaning, graph, prices, sessions, sketches
from shoplake.operators.best_scores import best_scores
from shoplake.schema import RAW_SCHEMA
from shoplake.sources import tables
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def clean_small(spark, sf_small):
    return cleaning.clean_events(tables.shop_events(spark, sf_small)).checkpoint()


def test_co_purchase_pairs(spark, sf_small):
    assert_matches_sql(catalog.co_purchase_pairs(spark, sf_small), baskets.CO_PURCHASE_PAIRS_SQL, sf_small)


def _brute_itemsets(baskets_list, min_count):
    counts = collections.Counter()
    for b in baskets_list:
        for k in range(1, len(b) + 1):
            for combo in itertools.combinations(sorted(b), k):
                counts[combo] += 1
    return {c: f for c, f in counts.items() if f >= min_count}


def _rows(spark, rows):
    # Invented purchase rows for the test: user, product.
    t0 = datetime.datetime(2024, 1, 1)
    data = [
        (t0 + datetime.timedelta(minutes=i), "purchase", p, 1, "a.b", "acme", 10.0, u, f"s{u}")
        for i, (u, p) in enumerate(rows)
    ]
    return cleaning.clean_events(spark.createDataFrame(data, RAW_SCHEMA))


def test_itemsets_and_rules_match_brute_force(spark):
    purchases = [(u, p) for u, items in {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2], 4: [2, 3, 4], 5: [4], 6: [1, 2, 3, 4]}.items() for p in items]
    clean = _rows(spark, purchases + [(1, 1)])  # a repeated purchase counts once per basket
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(clean).collect()}
    bs = collections.defaultdict(set)
    for u, p in purchases:
        bs[u].add(p)
    want = _brute_itemsets(list(bs.values()), max(2, math.ceil(0.001 * len(bs))))
    assert got == want
    n = len(bs)
    rules = {(tuple(r.antecedent), r.consequent): r for r in baskets.association_rules(clean).collect()}
    expected = {}
    for items, f in want.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(x for x in items if x != c)
            conf = f / want[ante]
            if conf >= 0.1:
                expected[(ante, c)] = (conf, conf / (want[(c,)] / n), f / n)
    assert set(rules) == set(expected)
    for key, (conf, lift, support) in expected.items():
        r = rules[key]
        assert r.confidence == pytest.approx(conf) and r.lift == pytest.approx(lift) and r.support == pytest.approx(support)


def test_itemsets_real_data_brute_force(spark, clean_small):
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(clean_small).collect()}
    bs = [set(r["items"]) for r in baskets.buyer_baskets(clean_small).collect()]
    want = _brute_itemsets(bs, max(2, math.ceil(0.001 * len(bs))))
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark, clean_small):
    got = {r.product_id: r.pagerank for r in graph.product_pagerank(clean_small).collect()}
    edges = sessions.product_transitions(clean_small).collect()
    nodes = sorted({e.from_product for e in edges} | {e.to_product for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e.from_product], idx[e.to_product]] += e.transitions
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = 0.15 / n + 0.85 * ((r[out > 0] / out[out > 0]) @ w[out > 0] + r[out == 0].sum() / n)
        done = np.abs(new - r).sum() < 1e-14
        r = new
        if done:
            break
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9


def test_approx_distinct_users_within_bound(spark, sf_mid):
    clean = cleaning.clean_events(tables.shop_events(spark, sf_mid))
    approx = {r.event_date: r for r in sketches.approx_daily_distinct_users(clean).collect()}
    exact = {
        r.event_date: r
        for r in clean.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
        .collect()
    }
    assert set(approx) == set(exact)
    for d, r in approx.items():
        assert r.events == exact[d].events
        assert abs(r.approx_users - exact[d].users) <= 0.05 * exact[d].users


def test_top_products_meet_thresholds(spark, clean_small):
    got = {r.product_id: r for r in sketches.approx_top_products(clean_small).collect()}
    views = clean_small.filter(F.col("event_type") == "view")
    v = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    for p, c in exact.items():
        if c >= 0.005 * v:
            assert p in got
    for p, r in got.items():
        assert exact[p] >= 0.004 * v and abs(r.est_views - exact[p]) <= 0.001 * v
        assert r.share_pct == pytest.approx(r.est_views / v * 100)


def test_stratified_sample(spark, sf_mid):
    clean = cleaning.clean_events(tables.shop_events(spark, sf_mid))
    sample = sketches.sample_events_stratified(clean)
    first = sample.collect()
    again = sketches.sample_events_stratified(clean).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert sample.exceptAll(clean).count() == 0
    by_type = collections.Counter(r.event_type for r in first)
    totals = {r.event_type: r["count"] for r in clean.groupBy("event_type").count().collect()}
    assert by_type["purchase"] == totals["purchase"]
    for kind, p in sketches.SAMPLE_FRACTIONS.items():
        expected = p * totals.get(kind, 0)
        if kind != "purchase" and expected >= 100:
            assert abs(by_type[kind] - expected) <= 4 * math.sqrt(expected)


def test_price_outliers_on_made_up_rows(spark):
    # Invented purchases of one product: median 10, two far-off prices.
    t0 = datetime.datetime(2024, 1, 1)
    prices_paid = [10.0, 10.0, 10.0, 9.0, 11.0, 16.0, 4.0]
    data = [
        (t0 + datetime.timedelta(hours=i), "purchase", 7, 1, None, None, p, 100 + i, None)
        for i, p in enumerate(prices_paid)
    ]
    clean = cleaning.clean_events(spark.createDataFrame(data, RAW_SCHEMA))
    got = sorted((r.price, r.median_price, r.deviation_pct) for r in prices.price_outliers(clean).collect())
    assert got == [(4.0, 10.0, -60.0), (16.0, 10.0, 60.0)]


def test_every_pair_of_a_single_basket_counts(spark, clean_small):
    got = {(r.product_a, r.product_b): r.sessions for r in baskets.co_purchase_pairs(clean_small, min_sessions=1).collect()}
    bought = collections.defaultdict(set)
    for r in clean_small.filter("event_type = 'purchase' and user_session is not null").collect():
        bought[r.user_session].add(r.product_id)
    want = collections.Counter((a, b) for items in bought.values() for a in items for b in items if a < b)
    assert got == want and 1 in want.values()


def test_itemsets_of_a_single_buyer_are_none(clean_small):
    one = clean_small.filter("event_type = 'purchase'").limit(1)
    assert baskets.frequent_itemsets(one).isEmpty()


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    from shoplake.operators import categories

    clean = cleaning.clean_events(tables.shop_events(spark, sf_mid))
    got = {r.category_code: r for r in categories.approx_price_quantiles(clean).collect()}
    buys = clean.filter((F.col("event_type") == "purchase") & F.col("category_code").isNotNull())
    prices_by_code = collections.defaultdict(list)
    for r in buys.select("category_code", "price").collect():
        prices_by_code[r.category_code].append(r.price)
    assert set(got) == set(prices_by_code)
    for code, values in prices_by_code.items():
        values.sort()
        n = len(values)
        assert got[code].purchases == n
        for name, q in categories.APPROX_QUANTILES.items():
            v = getattr(got[code], name)
            assert v in values
            target = math.ceil(q * n)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            # the value's ranks (all positions its ties span) reach within 1% of n of the target
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_best_products_are_found_without_scoring_every_pair(spark):
    # Made-up vectors: 600 users and 3,000 products, few of them long; one user's scores are all negative.
    random = np.random.default_rng(5)
    users = np.abs(random.normal(size=(600, 4))).astype("float32")
    users[7] *= -1
    products = (np.abs(random.normal(size=(3000, 4))) * random.pareto(3, size=(3000, 1))).astype("float32")
    owned = [(u, int(i)) for u in range(0, 600, 3) for i in np.argsort(-(products @ users[u]))[: u // 20]]
    table = lambda m: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id int, features array<float>").cache()

    class Model:
        userFactors, itemFactors, apart = table(users), table(products), []

        def recommendForUserSubset(self, chosen, n):
            self.apart += [r.u for r in chosen.collect()]
            rows = [(u, [(int(i), float(products[i] @ users[u])) for i in np.argsort(-(products @ users[u]))[:n]]) for u in self.apart]
            return spark.createDataFrame(rows, "u int, recommendations array<struct<i: int, rating: float>>")

    model, found = Model(), collections.defaultdict(dict)
    for r in best_scores(model, spark.createDataFrame(owned, "u int, i int"), 10).collect():
        found[r.u][r.i] = r.score
    assert model.apart == [7] and sum(map(len, found.values())) < 600 * 60
    for u, vector in enumerate(users):
        free = np.setdiff1d(np.arange(3000), [i for v, i in owned if v == u])
        best = free[np.argsort(-(products[free] @ vector))[:10]]
        assert all(abs(found[u][i] - products[i] @ vector) < 1e-4 for i in best)
