"""Integrity rules: against their SQL statements, a brute-force email check, and
small hand-built tables with planted violations."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest
from shop_data import assert_same_rows, data_dir, rows_of, schema_of

from shoplens.operators import quality as Q
from shoplens.plans import quality as P

REPORT = [("table_name", "string"), ("key_value", "bigint"), ("column_name", "string"), ("n_rows", "bigint")]

CASES = {
    "primary_key_violations": (P.primary_key_violations, P.PRIMARY_KEY_VIOLATIONS_SQL, REPORT),
    "key_version_conflicts": (P.key_version_conflicts, P.KEY_VERSION_CONFLICTS_SQL,
                              [("table_name", "string"), ("key_value", "bigint"), ("n_rows", "bigint"),
                               ("n_versions", "bigint")]),
    "product_name_duplicates": (P.product_name_duplicates, P.PRODUCT_NAME_DUPLICATES_SQL,
                                [("product_name", "string"), ("n_products", "bigint")]),
    "required_value_violations": (P.required_value_violations, P.REQUIRED_VALUE_VIOLATIONS_SQL, REPORT),
    "range_rule_violations": (P.range_rule_violations, P.RANGE_RULE_VIOLATIONS_SQL, REPORT),
    "order_status_domain_violations": (P.order_status_domain_violations, P.ORDER_STATUS_DOMAIN_VIOLATIONS_SQL, REPORT),
    "foreign_key_orphans": (P.foreign_key_orphans, P.FOREIGN_KEY_ORPHANS_SQL, REPORT),
    "type_length_violations": (P.type_length_violations, P.TYPE_LENGTH_VIOLATIONS_SQL, REPORT),
    "order_lines_quarantine_split": (P.order_lines_quarantine_split, P.ORDER_LINES_QUARANTINE_SPLIT_SQL,
                                     [("item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
                                      ("quantity", "int"), ("unit_price", "decimal(10,2)"),
                                      ("discount_pct", "decimal(5,2)"), ("reasons", "array<string>")]),
    "customer_dimension_build": (P.customer_dimension_build, P.CUSTOMER_DIMENSION_BUILD_SQL,
                                 [("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                                  ("email", "string"), ("city", "string"), ("state", "string"),
                                  ("join_date", "date"), ("is_premium", "boolean"), ("n_versions", "bigint")]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rule_matches_sql(spark, name, folder):
    fn, sql, schema = CASES[name]
    d = data_dir(folder)
    df = fn(spark, d)
    assert schema_of(df) == schema
    assert_same_rows(df, d, sql)


def _fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s.casefold()) if not unicodedata.category(c).startswith("M"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_email_duplicates_brute_force(spark, folder):
    d = data_dir(folder)
    rows = spark.read.parquet(f"{d}/shop_customers.parquet").select("customer_id", "email").collect()
    owners = defaultdict(set)
    for r in rows:
        if r.email is not None:
            owners[_fold(r.email)].add(r.customer_id)
    want = defaultdict(int)
    for r in rows:
        if r.email is not None and len(owners[_fold(r.email)]) > 1:
            want[r.customer_id] += 1
    got = {r.key_value: r.n_rows for r in P.email_duplicates(spark, d).collect()}
    assert got == dict(want)
    assert schema_of(P.email_duplicates(spark, d)) == REPORT


def test_email_fold_cases(spark):
    # Made-up addresses for the test.
    rows = [
        (1, "Anna@Example.test"), (2, "anna@example.test"),     # case only
        (3, "jose@example.test"), (4, "JOSÉ@example.test"),     # accent and case
        (5, " bob@example.test"), (6, "bob@example.test"),      # leading space counts
        (7, "strasse@example.test"), (8, "STRASSE@example.test"),
        (9, "same@example.test"), (9, "SAME@example.test"),     # one customer twice
        (10, None), (11, None),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, email string")
    got = {r.key_value: r.n_rows for r in Q.check_unique(df, "t", "customer_id", "email").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 7: 1, 8: 1}


def test_planted_violations(spark):
    products = spark.createDataFrame(
        [
            (1, "a", "c", "b", Decimal("10.00"), 5),
            (1, "a", "c", "b", Decimal("10.00"), 5),     # exact repeat: key violation, not a version conflict
            (2, "b", "c", "b", Decimal("0.00"), -1),     # price and stock out of range
            (3, None, "c", "b", None, None),             # NULLs: required, but pass ranges
            (None, "d", "c", "b", Decimal("1.00"), 1),   # NULL key
            (4, "e", "c", "b", Decimal("1.00"), 1),
            (4, "e", "c", "b", Decimal("2.00"), 1),      # second version
        ],
        "product_id bigint, product_name string, category string, brand string, "
        "unit_price decimal(10,2), stock_qty int",
    )
    pk = sorted(rows_of(Q.check_primary_key(products, "p", "product_id")), key=str)
    assert pk == sorted([("p", 1, "product_id", 2), ("p", None, "product_id", 1), ("p", 4, "product_id", 2)], key=str)
    versions = rows_of(Q.check_key_versions(products, "p", "product_id"))
    assert versions == [("p", 4, 2, 2)]
    rules = [("unit_price", 0, False, None, False), ("stock_qty", 0, True, None, False)]
    rng = sorted(rows_of(Q.check_range(products, "p", "product_id", rules)))
    assert rng == [("p", 2, "stock_qty", 1), ("p", 2, "unit_price", 1)]
    req = sorted(rows_of(Q.check_not_null(products, "p", "product_id", ["product_name", "unit_price", "stock_qty"])))
    assert req == [("p", 3, "product_name", 1), ("p", 3, "stock_qty", 1), ("p", 3, "unit_price", 1)]


def test_discount_bounds(spark):
    lines = spark.createDataFrame(
        [(1, Decimal("0")), (2, Decimal("100")), (3, None), (4, Decimal("100.01")), (5, Decimal("-0.01"))],
        "item_id bigint, discount_pct decimal(5,2)",
    )
    got = sorted(rows_of(Q.check_range(lines, "l", "item_id", [("discount_pct", 0, True, 100, True)])))
    assert got == [("l", 4, "discount_pct", 1), ("l", 5, "discount_pct", 1)]


def test_defaults_fill_only_omitted(spark):
    orders = spark.createDataFrame([(1, None), (2, "Shipped")], "order_id bigint, total string")
    filled = Q.apply_defaults(orders, {"status": "Pending"})
    assert rows_of(filled) == [(1, None, "Pending"), (2, "Shipped", "Pending")]
    sent = spark.createDataFrame([(1, None), (2, "Shipped")], "order_id bigint, status string")
    assert rows_of(Q.apply_defaults(sent, {"status": "Pending"})) == [(1, None), (2, "Shipped")]
    assert rows_of(Q.apply_defaults(sent, {"status": "Pending"}, omitted_is_null=True)) == [(1, "Pending"), (2, "Shipped")]


def test_audit_is_union_of_rules(spark):
    d = data_dir("odd")
    audit = P.shop_integrity_audit(spark, d)
    assert schema_of(audit) == [("rule", "string")] + REPORT
    total = audit.count()
    assert total == sum(job(spark, d).count() for _, job in P.AUDIT_RULES)
    assert {r.rule for r in audit.select("rule").distinct().collect()} <= {r for r, _ in P.AUDIT_RULES}


def test_quarantine_split_writes_both_tables(spark, tmp_path):
    d = data_dir("odd")
    out = str(tmp_path / "split")
    both = P.order_lines_quarantine_split(spark, d, out)
    valid = spark.read.parquet(f"{out}/lines/quarantined=false")
    quarantine = spark.read.parquet(f"{out}/lines/quarantined=true")
    assert valid.where("size(reasons) > 0").count() == 0
    assert quarantine.where("size(reasons) = 0").count() == 0
    assert valid.count() + quarantine.count() == both.count()
    assert quarantine.count() > 0


def test_dimension_tables(spark, tmp_path):
    d = data_dir("odd")
    out = str(tmp_path / "dim")
    P.customer_dimension_build(spark, d, out)
    dim = spark.read.parquet(f"{out}/customers/in_conflict=false")
    quarantine = spark.read.parquet(f"{out}/customers/in_conflict=true")
    assert dim.where("n_versions <> 1").count() == 0
    assert quarantine.where("n_versions < 2").count() == 0
    assert dim.select("customer_id").distinct().count() == dim.count()
    assert dim.join(quarantine, "customer_id").count() == 0
    _ = dt


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_rules_one_by_one(spark, folder):
    from pyspark.sql import functions as F

    d = data_dir(folder)
    one_by_one = None
    for rule, job in P.AUDIT_RULES:
        part = job(spark, d).select(F.lit(rule).alias("rule"), *Q.VIOLATION_COLUMNS)
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    assert sorted(rows_of(P.integrity_report(spark, d)), key=str) == sorted(rows_of(one_by_one), key=str)


def test_unique_byte_for_byte(spark):
    # Made-up addresses for the test.
    rows = [(1, "a@x.test"), (2, "A@x.test"), (3, "a@x.test"), (4, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string")
    got = {r.key_value for r in Q.check_unique(df, "t", "customer_id", "email", fold=False).collect()}
    assert got == {1, 3}
    folded = {r.key_value for r in Q.check_unique(df, "t", "customer_id", "email").collect()}
    assert folded == {1, 2, 3}
