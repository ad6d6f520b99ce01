"""Estimates against exact brute-force answers: distinct counts within 5%
for every group, and quantiles that satisfy the rank rule."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from shop_data import data_dir, schema_of

from shoplens.plans import reports as R


def _rows(spark, d, name):
    return spark.read.parquet(f"{d}/{name}.parquet").collect()


@pytest.mark.parametrize("rsd", [None, 0.01])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_buyers_within_bound(spark, folder, rsd):
    d = data_dir(folder)
    buyer_of = defaultdict(set)
    for o in _rows(spark, d, "shop_orders"):
        buyer_of[o.order_id].add(o.customer_id)
    exact = defaultdict(set)
    for it in _rows(spark, d, "shop_order_items"):
        for c in buyer_of.get(it.order_id, ()):
            if c is not None:
                exact[it.product_id].add(c)
        if it.order_id in buyer_of:
            exact.setdefault(it.product_id, exact[it.product_id])
    got = R.distinct_buyers_per_product_approx(spark, d, rsd=rsd)
    assert schema_of(got) == [("product_id", "bigint"), ("approx_buyers", "double")]
    est = {r.product_id: r.approx_buyers for r in got.collect()}
    assert set(est) == set(exact)
    for p, s in exact.items():
        assert abs(est[p] - len(s)) <= 0.05 * len(s), (p, est[p], len(s))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_per_state_within_bound(spark, folder):
    d = data_dir(folder)
    states = defaultdict(set)
    for c in _rows(spark, d, "shop_customers"):
        states[c.customer_id].add(c.state)
    exact = defaultdict(set)
    for o in _rows(spark, d, "shop_orders"):
        for s in states.get(o.customer_id, ()):
            exact[s].add(o.customer_id)
    got = R.distinct_customers_per_state_approx(spark, d)
    assert schema_of(got) == [("state", "string"), ("approx_customers", "double")]
    est = {r.state: r.approx_customers for r in got.collect()}
    assert set(est) == set(exact)
    for s, ids in exact.items():
        assert abs(est[s] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_price_quantiles_rank_rule(spark, folder):
    d = data_dir(folder)
    prices = defaultdict(list)
    for p in {tuple(r) for r in _rows(spark, d, "shop_products")}:
        if p[4] is not None:
            prices[p[2]].append(p[4])
    got = R.category_price_quantiles_approx(spark, d)
    assert schema_of(got) == [("category", "string"), ("p50", "decimal(10,2)"), ("p90", "decimal(10,2)"),
                              ("n_prices", "bigint")]
    rows = {r.category: r for r in got.collect()}
    assert set(rows) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert rows[cat].n_prices == n
        for q, v in ((0.5, rows[cat].p50), (0.9, rows[cat].p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - target) <= tol for r in ranks), (cat, q, v)
