"""Report jobs against their SQL statements (run by DuckDB on the same files),
on the regular tables and on the small copy with nulls, repeated rows and
repeated keys; plus output schemas and row order where it is promised."""

from __future__ import annotations

import pytest
from shop_data import assert_same_rows, rows_of, schema_of

from shoplens.plans import reports as R

CUST = [
    ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
    ("city", "string"), ("state", "string"), ("join_date", "date"), ("is_premium", "boolean"),
]
ORD = [
    ("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"), ("status", "string"),
    ("total_amount", "decimal(12,2)"),
]
PROD = [
    ("product_id", "bigint"), ("product_name", "string"), ("category", "string"), ("brand", "string"),
    ("unit_price", "decimal(10,2)"), ("stock_qty", "int"),
]

CASES = {
    "order_status_revenue": (R.order_status_revenue, R.ORDER_STATUS_REVENUE_SQL,
                             [("status", "string"), ("order_count", "bigint"), ("total_revenue", "decimal(22,2)")]),
    "customers_full_scan": (R.customers_full_scan, R.CUSTOMERS_FULL_SCAN_SQL, CUST),
    "customer_name_city": (R.customer_name_city, R.CUSTOMER_NAME_CITY_SQL,
                           [("first_name", "string"), ("last_name", "string"), ("city", "string")]),
    "delivered_orders": (R.delivered_orders, R.DELIVERED_ORDERS_SQL, ORD),
    "category_products_above_price": (R.category_products_above_price, R.CATEGORY_PRODUCTS_ABOVE_PRICE_SQL, PROD),
    "state_customers_joined_in_year": (R.state_customers_joined_in_year, R.STATE_CUSTOMERS_JOINED_IN_YEAR_SQL, CUST),
    "orders_in_window_not_cancelled": (R.orders_in_window_not_cancelled, R.ORDERS_IN_WINDOW_NOT_CANCELLED_SQL, ORD),
    "orders_since_date": (R.orders_since_date, R.ORDERS_SINCE_DATE_SQL, ORD),
    "customers_joined_in_year": (R.customers_joined_in_year, R.CUSTOMERS_JOINED_IN_YEAR_SQL, CUST),
    "products_in_id_list": (R.products_in_id_list, R.PRODUCTS_IN_ID_LIST_SQL, PROD),
    "distinct_categories": (R.distinct_categories, R.DISTINCT_CATEGORIES_SQL, [("category", "string")]),
    "total_order_count": (R.total_order_count, R.TOTAL_ORDER_COUNT_SQL, [("total_orders", "bigint")]),
    "delivered_revenue": (R.delivered_revenue, R.DELIVERED_REVENUE_SQL, [("delivered_revenue", "decimal(22,2)")]),
    "category_avg_price": (R.category_avg_price, R.CATEGORY_AVG_PRICE_SQL,
                           [("category", "string"), ("avg_price", "decimal(14,6)")]),
    "category_price_range": (R.category_price_range, R.CATEGORY_PRICE_RANGE_SQL,
                             [("category", "string"), ("max_price", "decimal(10,2)"), ("min_price", "decimal(10,2)")]),
    "categories_avg_price_above": (R.categories_avg_price_above, R.CATEGORIES_AVG_PRICE_ABOVE_SQL,
                                   [("category", "string"), ("avg_price", "decimal(14,6)")]),
    "delivered_vs_not_counts": (R.delivered_vs_not_counts, R.DELIVERED_VS_NOT_COUNTS_SQL,
                                [("delivered_orders", "bigint"), ("not_delivered_orders", "bigint")]),
    "product_price_tiers": (R.product_price_tiers, R.PRODUCT_PRICE_TIERS_SQL,
                            [("product_name", "string"), ("unit_price", "decimal(10,2)"), ("price_tier", "string")]),
    "customer_join_year": (R.customer_join_year, R.CUSTOMER_JOIN_YEAR_SQL,
                           [("customer_id", "bigint"), ("join_date", "date"), ("join_year", "int")]),
    "customer_join_year_counts": (R.customer_join_year_counts, R.CUSTOMER_JOIN_YEAR_COUNTS_SQL,
                                  [("join_year", "int"), ("n_customers", "bigint")]),
    "monthly_status_revenue": (R.monthly_status_revenue, R.MONTHLY_STATUS_REVENUE_SQL,
                               [("month", "date"), ("status", "string"), ("n_orders", "bigint"),
                                ("revenue", "decimal(22,2)")]),
    "state_city_customer_counts": (R.state_city_customer_counts, R.STATE_CITY_CUSTOMER_COUNTS_SQL,
                                   [("state", "string"), ("city", "string"), ("n_customers", "bigint")]),
    "top_products_by_units": (R.top_products_by_units, R.TOP_PRODUCTS_BY_UNITS_SQL,
                              [("rank", "int"), ("product_id", "bigint"), ("units", "bigint"), ("n_lines", "bigint")]),
    "customer_order_summary": (R.customer_order_summary, R.CUSTOMER_ORDER_SUMMARY_SQL,
                               [("customer_id", "bigint"), ("n_orders", "bigint"), ("total_spent", "decimal(22,2)"),
                                ("first_order_date", "date"), ("last_order_date", "date")]),
    "premium_vs_regular_revenue": (R.premium_vs_regular_revenue, R.PREMIUM_VS_REGULAR_REVENUE_SQL,
                                   [("is_premium", "boolean"), ("n_orders", "bigint"), ("revenue", "decimal(22,2)")]),
    "delivered_revenue_by_state": (R.delivered_revenue_by_state, R.DELIVERED_REVENUE_BY_STATE_SQL,
                                   [("state", "string"), ("n_orders", "bigint"), ("revenue", "decimal(22,2)")]),
    "category_line_revenue": (R.category_line_revenue, R.CATEGORY_LINE_REVENUE_SQL,
                              [("category", "string"), ("n_lines", "bigint"), ("units", "bigint"),
                               ("gross", "decimal(38,2)"), ("net", "double")]),
    "price_tier_line_units": (R.price_tier_line_units, R.PRICE_TIER_LINE_UNITS_SQL,
                              [("price_tier", "string"), ("n_lines", "bigint"), ("units", "bigint")]),
    "orders_with_customer_names": (R.orders_with_customer_names, R.ORDERS_WITH_CUSTOMER_NAMES_SQL,
                                   [("order_id", "bigint"), ("order_date", "date"), ("first_name", "string"),
                                    ("last_name", "string"), ("total_amount", "decimal(12,2)")]),
    "customers_with_orders": (R.customers_with_orders, R.CUSTOMERS_WITH_ORDERS_SQL,
                              [("customer_id", "bigint"), ("first_name", "string"), ("order_id", "bigint"),
                               ("total_amount", "decimal(12,2)")]),
    "customers_right_join_orders": (R.customers_right_join_orders, R.CUSTOMERS_RIGHT_JOIN_ORDERS_SQL,
                                    [("order_id", "bigint"), ("customer_id", "bigint"), ("first_name", "string"),
                                     ("total_amount", "decimal(12,2)")]),
    "customers_full_join_orders": (R.customers_full_join_orders, R.CUSTOMERS_FULL_JOIN_ORDERS_SQL,
                                   [("customer_id", "bigint"), ("first_name", "string"), ("order_id", "bigint"),
                                    ("total_amount", "decimal(12,2)")]),
    "customer_order_union_distinct": (R.customer_order_union_distinct, R.CUSTOMER_ORDER_UNION_DISTINCT_SQL,
                                      [("customer_id", "bigint"), ("first_name", "string"), ("order_id", "bigint"),
                                       ("total_amount", "decimal(12,2)")]),
    "order_lines_with_products": (R.order_lines_with_products, R.ORDER_LINES_WITH_PRODUCTS_SQL,
                                  [("order_id", "bigint"), ("product_name", "string"), ("quantity", "int"),
                                   ("unit_price", "decimal(10,2)"), ("discount_pct", "decimal(5,2)")]),
    "order_total_reconciliation": (R.order_total_reconciliation, R.ORDER_TOTAL_RECONCILIATION_SQL,
                                   [("order_id", "bigint"), ("total_amount", "decimal(12,2)"), ("n_lines", "bigint"),
                                    ("lines_gross", "decimal(38,2)"), ("lines_net", "decimal(38,2)"),
                                    ("gross_gap", "decimal(38,2)"), ("net_gap", "decimal(38,2)")]),
    "customers_without_orders": (R.customers_without_orders, R.CUSTOMERS_WITHOUT_ORDERS_SQL,
                                 [("customer_id", "bigint"), ("n_versions", "bigint")]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, name, folder):
    from shop_data import data_dir

    fn, sql, schema = CASES[name]
    d = data_dir(folder)
    df = fn(spark, d)
    assert schema_of(df) == schema
    ordered = name in ("order_status_revenue", "top_products_by_units")
    assert_same_rows(df, d, sql, ordered=ordered)


def test_flagship_order_and_empty(spark, sf0001, tmp_path):
    rows = rows_of(R.order_status_revenue(spark, sf0001))
    revenue = [r[2] for r in rows]
    present = [v for v in revenue if v is not None]
    assert present == sorted(present, reverse=True)
    assert all(v is None for v in revenue[len(present):])
    # An empty orders table gives no groups.
    empty = spark.read.parquet(f"{sf0001}/shop_orders.parquet").limit(0)
    empty.write.parquet(str(tmp_path / "shop_orders.parquet"))
    assert R.order_status_revenue(spark, str(tmp_path)).count() == 0
    assert rows_of(R.total_order_count(spark, str(tmp_path))) == [(0,)]
    assert rows_of(R.delivered_vs_not_counts(spark, str(tmp_path))) == [(None, None)]
    assert rows_of(R.delivered_revenue(spark, str(tmp_path))) == [(None,)]


def test_year_filter_pushes_both_bounds(spark, sf0001):
    plan = R.customers_joined_in_year(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(join_date" in plan and "LessThan(join_date" in plan


def test_price_tier_boundaries(spark):
    from decimal import Decimal

    from shoplens.functions.pricing import price_tier

    prices = [Decimal("999.99"), Decimal("1000.00"), Decimal("3000.00"), Decimal("3000.01"), None, Decimal("-5.00")]
    df = spark.createDataFrame([(p,) for p in prices], "p decimal(10,2)")
    got = [r[0] for r in df.select(price_tier("p")).collect()]
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium", "Budget"]


@pytest.mark.parametrize("year", [2023, 2024, 2025])
def test_year_range_equals_extracted_year(spark, odd, year):
    from pyspark.sql import functions as F

    ranged = R.customers_joined_in_year(spark, odd, year=year)
    extracted = R.customers_full_scan(spark, odd).where(F.year("join_date") == year)
    assert sorted(rows_of(ranged), key=str) == sorted(rows_of(extracted), key=str)


def test_sql_over_registered_views(spark, sf0001):
    from shoplens.sources.tables import register_views

    names = register_views(spark, sf0001)
    assert {"orders", "shop_orders", "customers", "product_listings"} <= set(names)
    by_sql = spark.sql(
        "SELECT status, COUNT(*) AS order_count, SUM(total_amount) AS total_revenue FROM orders GROUP BY status"
    )
    by_job = R.order_status_revenue(spark, sf0001)
    assert sorted(rows_of(by_sql), key=repr) == sorted(rows_of(by_job), key=repr)


def test_register_views_skips_missing_tables(spark, tmp_path, sf0001):
    import shutil

    from shoplens.sources.tables import register_views

    shutil.copy(f"{sf0001}/shop_products.parquet", tmp_path / "shop_products.parquet")
    names = register_views(spark, str(tmp_path))
    assert names == ["shop_products", "products"]
    assert spark.sql("SELECT COUNT(*) FROM products").collect()[0][0] > 0


def test_price_tier_rule_on_random_prices(spark):
    from decimal import Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from shoplens.functions.pricing import price_tier

    prices = st.one_of(st.none(), st.decimals(min_value=Decimal("-10"), max_value=Decimal("4000"), places=2))

    @settings(max_examples=5, deadline=None)
    @given(values=st.lists(prices, min_size=1, max_size=30))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "p decimal(10,2)")
        got = [r[0] for r in df.select(price_tier("p")).collect()]
        want = ["Budget" if v is not None and v < 1000 else
                "Mid-Range" if v is not None and v <= 3000 else "Premium" for v in values]
        assert got == want

    check()
