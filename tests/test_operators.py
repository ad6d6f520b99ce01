"""DataFrame-level operators on small tables built here: CSV scan with type
inference (against pandas), declared-type checks, checked inserts, one
all-or-nothing change batch, and outer joins built from splittable parts
(against Spark's own joins)."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pandas as pd
import pytest
from shop_data import rows_of

from shoplens.operators import changes as X
from shoplens.operators import cleaning as C
from shoplens.operators import quality as Q
from shoplens.sources import schemas as S
from shoplens.sources.csv import csv_scan

D = Decimal


@pytest.fixture()
def shop(spark):
    # A tiny made-up shop: two customers, three products, two orders, three lines.
    customers = spark.createDataFrame(
        [
            (1, "Ana", "Ruiz", "ana@shop.test", "Lima", "North", dt.date(2024, 1, 5), True),
            (2, "Ben", "Okafor", "ben@shop.test", "Oslo", "South", dt.date(2023, 12, 31), None),
        ],
        S.CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (10, "Lamp", "Home", "Lux", D("1299.00"), 300),
            (11, "Mug", "Home", "Cera", D("599.00"), 400),
            (12, "Desk", "Home", "Oak", D("3499.00"), 0),
        ],
        S.PRODUCTS,
    )
    orders = spark.createDataFrame(
        [(100, 1, dt.date(2024, 8, 1), "Delivered", D("1299.00")), (101, 2, dt.date(2024, 8, 2), "Pending", D("0.00"))],
        S.ORDERS,
    )
    items = spark.createDataFrame(
        [(500, 100, 10, 1, D("1299.00"), D("0")), (501, 101, 11, 2, D("599.00"), None),
         (502, 101, 10, 1, D("1200.00"), D("5.00"))],
        S.ORDER_ITEMS,
    )
    return {"shop_customers": customers, "shop_products": products, "shop_orders": orders, "shop_order_items": items}


def test_checked_insert_rejects_negative_price(spark, shop):
    rows = spark.createDataFrame([(13, "Rug", "Home", "Wool", D("-50.00"), 5)], S.PRODUCTS)
    table, violations = X.checked_insert(shop, "shop_products", rows)
    assert table.count() == 3
    assert [(r.rule, r.key_value, r.column_name) for r in violations.collect()] == [("range", 13, "unit_price")]


def test_checked_insert_rejects_email_in_other_case(spark, shop):
    rows = spark.createDataFrame(
        [(3, "Cleo", "Diaz", "ANA@Shop.test", "Quito", "North", dt.date(2024, 2, 1), False)], S.CUSTOMERS
    )
    table, violations = X.checked_insert(shop, "shop_customers", rows)
    assert table.count() == 2
    assert {r.rule for r in violations.collect()} == {"unique_email"}


def test_checked_insert_rejects_unknown_customer_and_fills_default(spark, shop):
    bad = spark.createDataFrame([(102, 999, dt.date(2024, 9, 1), "Pending", D("10.00"))], S.ORDERS)
    table, violations = X.checked_insert(shop, "shop_orders", bad)
    assert table.count() == 2
    assert [(r.rule, r.column_name) for r in violations.collect()] == [("foreign_key", "customer_id")]
    # Status omitted: the default applies and the insert goes through.
    good = spark.createDataFrame([(103, 1, dt.date(2024, 9, 1), D("10.00"))],
                                 "order_id bigint, customer_id bigint, order_date date, total_amount decimal(12,2)")
    table, violations = X.checked_insert(shop, "shop_orders", good)
    assert violations.isEmpty()
    assert table.where("order_id = 103").select("status").collect()[0][0] == "Pending"


def test_checked_insert_rejects_repeated_and_stored_keys(spark, shop):
    rows = spark.createDataFrame(
        [(11, "Cup", "Home", "Cera", D("5.00"), 1), (14, "Pan", "Home", "Iron", D("9.00"), 1),
         (14, "Pot", "Home", "Iron", D("9.00"), 1), (None, "Lid", "Home", "Iron", D("2.00"), 1)],
        S.PRODUCTS,
    )
    _, violations = X.checked_insert(shop, "shop_products", rows)
    keys = sorted((r.key_value is None, r.key_value) for r in violations.where("rule = 'primary_key'").collect())
    assert keys == [(False, 11), (False, 14), (True, None)]


def test_change_batch_applies_then_replay_is_rejected(spark, shop):
    order = spark.createDataFrame([(102, 2, dt.date(2024, 9, 1), "Pending", D("1898.00"))], S.ORDERS)
    lines = spark.createDataFrame(
        [(600, 102, 10, 1, D("1299.00"), D("0")), (601, 102, 11, 1, D("599.00"), D("0"))], S.ORDER_ITEMS
    )
    stock = spark.createDataFrame([(10, -1), (11, -1)], "product_id bigint, qty_change int")
    new, violations = X.apply_change_batch(shop, order, lines, stock)
    assert violations.isEmpty()
    assert new["shop_orders"].count() == 3 and new["shop_order_items"].count() == 5
    assert {r.product_id: r.stock_qty for r in new["shop_products"].collect()} == {10: 299, 11: 399, 12: 0}
    again, violations = X.apply_change_batch(new, order, lines, stock)
    assert {r.rule for r in violations.collect()} == {"primary_key"}
    assert again["shop_orders"].count() == 3 and again["shop_order_items"].count() == 5


def test_change_batch_out_of_stock_changes_nothing(spark, shop):
    order = spark.createDataFrame([(104, 1, dt.date(2024, 9, 2), "Pending", D("3499.00"))], S.ORDERS)
    lines = spark.createDataFrame([(602, 104, 12, 1, D("3499.00"), None)], S.ORDER_ITEMS)
    stock = spark.createDataFrame([(12, -1)], "product_id bigint, qty_change int")
    new, violations = X.apply_change_batch(shop, order, lines, stock)
    assert [(r.rule, r.key_value, r.column_name) for r in violations.collect()] == [("range", 12, "stock_qty")]
    for name in shop:
        assert sorted(rows_of(new[name])) == sorted(rows_of(shop[name]))


def test_check_types_width_and_precision(spark):
    long_name = "x" * 51
    rows = spark.createDataFrame(
        [(1, long_name, D("100000000.00")), (2, "ok", D("99999999.99")), (3, None, None)],
        "product_id bigint, product_name string, unit_price decimal(20,2)",
    )
    got = sorted(rows_of(Q.check_types(rows, "p", "product_id", S.PRODUCTS, {"product_name": 50})))
    assert got == [("p", 1, "product_name", 1), ("p", 1, "unit_price", 1)]


def test_csv_scan_agrees_with_pandas(spark, tmp_path):
    # Made-up product file with missing tokens, quotes, commas and a line break.
    text = (
        'product_id,title,brand,final_price,in_stock\n'
        '1,"Lamp, tall",Lux,1299.5,yes\n'
        '2,"He said ""hi""",NA,,no\n'
        '3,"two\nlines",N/A,899,\n'
        '4,plain,Cera,-5,null\n'
    )
    path = tmp_path / "products.csv"
    path.write_text(text, encoding="utf-8")
    got = csv_scan(spark, str(path))
    want = pd.read_csv(path)
    assert got.columns == list(want.columns)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint", "string", "string", "double", "string"]
    rows = sorted(got.collect(), key=lambda r: r.product_id)
    for r, (_, w) in zip(rows, want.iterrows()):
        for c in want.columns:
            a, b = r[c], w[c]
            if b is None or (isinstance(b, float) and math.isnan(b)):
                assert a is None
            else:
                assert a == b
    cleaned = C.clean_pipeline(got.withColumn("final_price", got["final_price"].cast("string")),
                               "final_price", "product_id")
    assert rows_of(cleaned.select("product_id", "total_amount")) == [(1, 1299.5)]


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_outer_joins_equal_native_joins(spark, how):
    from shoplens.operators import relational as R

    left = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "n"), (4, "d")] + [(7, f"h{i}") for i in range(3)],
        "k bigint, lv string",
    )
    right = spark.createDataFrame(
        [(1, 10.0), (3, 30.0), (None, 0.0), (4, 40.0), (4, 41.0)] + [(7, float(i)) for i in range(50)],
        "k bigint, rv double",
    )
    ours = {"left": R.left_outer_join, "right": R.right_outer_join, "full": R.full_outer_join}[how](left, right, "k")
    native = left.join(right, "k", how)
    assert ours.columns == native.columns
    assert sorted(rows_of(ours), key=repr) == sorted(rows_of(native), key=repr)


def test_csv_scan_custom_tokens_without_inference(spark, tmp_path):
    # Made-up file; '-' counts as missing here, 'NA' does not.
    path = tmp_path / "p.csv"
    path.write_text("a,b\n1,-\nNA,2\n", encoding="utf-8")
    got = csv_scan(spark, str(path), na_values=["-"], infer=False)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["string", "string"]
    assert sorted(rows_of(got), key=repr) == sorted([("1", None), ("NA", "2")], key=repr)


def test_clustered_write_of_customers_prunes_by_state(spark, tmp_path):
    from pyspark.sql import functions as F

    from shoplens.plans.tables import clustered_write
    from shoplens.sources.tables import read_table

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    customers = read_table(spark, d, "shop_customers")
    out = str(tmp_path / "customers")
    clustered_write(customers, out, "state", "join_date", "customer_id")
    back = spark.read.schema(S.CUSTOMERS).parquet(out).select(*S.CUSTOMERS.fieldNames())
    assert back.count() == customers.count()
    lenko = back.where((F.col("state") == "Lenko") & (F.col("join_date") >= F.lit(dt.date(2024, 1, 1))))
    plan = lenko._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Lenko" in plan
    want = customers.where((F.col("state") == "Lenko") & (F.col("join_date") >= F.lit(dt.date(2024, 1, 1))))
    assert sorted(rows_of(lenko), key=repr) == sorted(rows_of(want), key=repr)


def test_small_relational_helpers(spark):
    from pyspark.sql import functions as F

    from shoplens.operators import relational as R

    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n bigint, s string")
    fixed = R.stamp_date(df, "order_date", dt.date(2026, 4, 1))
    assert {r.order_date for r in fixed.collect()} == {dt.date(2026, 4, 1)}
    today = R.stamp_date(df, "order_date").select(F.max("order_date") == F.current_date()).collect()[0][0]
    assert today
    counts = rows_of(R.table_row_counts({"x": df, "empty": df.limit(0)}))
    assert sorted(counts) == [("empty", 0), ("x", 3)]
    assert [r.n for r in R.head_rows(df, "n", 5).collect()] == [1, 2, 3]
    assert [r.n for r in R.tail_rows(df, "n", 2).collect()] == [2, 3]
    ranked = rows_of(R.top_k(df, [F.desc("n")], 2).select("rank", "n"))
    assert ranked == [(1, 3), (2, 2)]


def test_checked_insert_customer_default_and_width(spark, shop):
    # Made-up customers; the first omits is_premium, the second has a 51-character name.
    ddl = "customer_id bigint, first_name string, last_name string, email string, city string, state string, join_date date"
    ok_row = spark.createDataFrame([(5, "Eva", "Lund", "eva@shop.test", "Bergen", "West", dt.date(2024, 3, 3))], ddl)
    table, violations = X.checked_insert(shop, "shop_customers", ok_row)
    assert violations.isEmpty()
    assert table.where("customer_id = 5").select("is_premium").collect()[0][0] is False
    long_row = spark.createDataFrame([(6, "x" * 51, "Lund", "x@shop.test", "Bergen", "West", dt.date(2024, 3, 3))], ddl)
    table, violations = X.checked_insert(shop, "shop_customers", long_row)
    assert table.count() == 2
    assert [(r.rule, r.column_name) for r in violations.collect()] == [("length", "first_name")]


@pytest.mark.parametrize("bits", [64, 1 << 25])
def test_without_listed_is_an_anti_join(spark, bits):
    from shoplens.operators import relational as R

    rows = spark.range(200).selectExpr("if(id % 50 = 0, null, id % 150) AS id", "id AS n")
    listed = spark.range(0, 300, 7).union(spark.range(0, 30, 7)).union(spark.sql("SELECT CAST(null AS bigint)"))
    want = sorted(n for n in range(200) if n % 50 == 0 or n % 150 % 7)
    assert sorted(r.n for r in R.without_listed(rows, "id", listed, bits).collect()) == want
    assert R.without_listed(rows, "id", listed.where("false")).count() == 200
