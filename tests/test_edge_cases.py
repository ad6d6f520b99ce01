"""Jobs on a tiny, made-up shop written as Parquet: customers without orders,
orders of unknown customers, identical projected rows in outer joins, tier
and year boundaries, and previews of fewer than five lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from shop_data import rows_of

from shoplens.plans import listings as L
from shoplens.plans import reports as R
from shoplens.sources import schemas as S


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("tiny")
    customers = [
        (1, "Ana", "Ruiz", "ana@shop.test", "Lima", "North", dt.date(2023, 12, 31), True),
        (2, "Ben", "Okafor", "ben@shop.test", "Oslo", "North", dt.date(2024, 1, 1), False),
        (2, "Ben", "Okafor", "ben@shop.test", "Oslo", "North", dt.date(2024, 1, 1), False),   # exact repeat
        (3, "Cleo", "Diaz", "cleo@shop.test", "Quito", "South", dt.date(2024, 12, 31), None),  # no orders
        (4, "Dev", "Rao", None, "Pune", "South", dt.date(2025, 1, 1), True),
    ]
    orders = [
        (10, 1, dt.date(2024, 8, 10), "Delivered", D("100.00")),
        (11, 2, dt.date(2024, 8, 25), "Cancelled", D("50.00")),
        (12, 99, dt.date(2024, 8, 26), "Pending", D("10.00")),    # unknown customer
        (13, None, None, None, None),
    ]
    products = [
        (20, "a", "Home", "x", D("999.99"), 1), (21, "b", "Home", "x", D("1000.00"), 1),
        (22, "c", "Home", "x", D("3000.00"), 1), (23, "d", "Home", "x", D("3000.01"), 1),
        (24, "e", "Home", "x", None, 1),
    ]
    listings = [
        (2, "1", "t1", "B", "c", "10", "9.50", "INR", "4", "1", "s"),
        (3, "2", "t2", "B", "c", "10", "NA", "INR", "4", "1", "s"),
        (4, "1", "t1", "B", "c", "10", "9.50", "INR", "4", "1", "s"),
    ]
    spark.createDataFrame(customers, S.CUSTOMERS).write.parquet(str(d / "shop_customers.parquet"))
    spark.createDataFrame(orders, S.ORDERS).write.parquet(str(d / "shop_orders.parquet"))
    spark.createDataFrame(products, S.PRODUCTS).write.parquet(str(d / "shop_products.parquet"))
    spark.createDataFrame(listings, S.LISTINGS).write.parquet(str(d / "product_listings.parquet"))
    return str(d)


def test_left_join_pads_customers_without_orders(spark, tiny):
    rows = rows_of(R.customers_with_orders(spark, tiny))
    assert (3, "Cleo", None, None) in rows and (4, "Dev", None, None) in rows
    assert sum(1 for r in rows if r[0] == 2) == 2   # both stored rows of customer 2 pair with order 11
    assert all(r[2] != 12 for r in rows)             # orders of unknown customers do not appear


def test_full_join_keeps_repeats_union_collapses(spark, tiny):
    full = rows_of(R.customers_full_join_orders(spark, tiny))
    union = rows_of(R.customer_order_union_distinct(spark, tiny))
    assert full.count((2, "Ben", 11, D("50.00"))) == 2
    assert union.count((2, "Ben", 11, D("50.00"))) == 1
    assert (99, None, 12, D("10.00")) in full and (None, None, 13, None) in full
    assert sorted(set(full), key=repr) == sorted(union, key=repr)


def test_customers_without_orders(spark, tiny):
    assert sorted(rows_of(R.customers_without_orders(spark, tiny))) == [(3, 1), (4, 1)]


def test_tier_and_year_boundaries(spark, tiny):
    tiers = {r[0]: r[2] for r in rows_of(R.product_price_tiers(spark, tiny))}
    assert tiers == {"a": "Budget", "b": "Mid-Range", "c": "Mid-Range", "d": "Premium", "e": "Premium"}
    joined = sorted(r[0] for r in rows_of(R.customers_joined_in_year(spark, tiny, year=2024)))
    assert joined == [2, 2, 3]
    window = sorted(r[0] for r in rows_of(R.orders_in_window_not_cancelled(spark, tiny)))
    assert window == [10]


def test_null_status_and_counts(spark, tiny):
    report = rows_of(R.order_status_revenue(spark, tiny))
    assert report[-1] == (None, 1, None)
    assert rows_of(R.delivered_vs_not_counts(spark, tiny)) == [(1, 2)]


def test_short_previews_keep_order(spark, tiny):
    assert [r[0] for r in rows_of(L.listing_first_rows(spark, tiny))] == [2, 3, 4]
    assert [r[0] for r in rows_of(L.listing_last_rows(spark, tiny))] == [2, 3, 4]
    assert [r[0] for r in rows_of(L.listing_drop_duplicates(spark, tiny).orderBy("line_no"))] == [2, 3]
    assert [r[0] for r in rows_of(L.listing_drop_missing(spark, tiny).orderBy("line_no"))] == [2, 4]
