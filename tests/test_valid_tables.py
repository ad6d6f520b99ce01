"""Building valid shop tables: the audit of the result, and a plain version of the rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from shop_data import data_dir, rows_of

from shoplens.plans import quality as Q
from shoplens.plans.valid_tables import build_valid_tables, checked_keys, shop_valid_tables_build
from shoplens.sources import schemas as S
from shoplens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_tables_obey_every_rule(spark, tmp_path, folder):
    source, out = data_dir(folder), str(tmp_path / "valid")
    rejected = defaultdict(dict)
    for table, key, reasons in rows_of(shop_valid_tables_build(spark, source, out)):
        assert key not in rejected[table]
        rejected[table][key] = set(reasons)
    assert Q.shop_integrity_audit(spark, out, str(tmp_path / "audit")).isEmpty()
    rules = [("required", Q.required_value_violations), ("range", Q.range_rule_violations), ("email", Q.email_duplicates),
             ("status", Q.order_status_domain_violations), ("length", Q.type_length_violations), ("versions", Q.key_version_conflicts)]
    want = {t: defaultdict(set) for t in Q.SHOP}
    for reason, rule in rules:
        for row in rule(spark, source).collect():
            want[row.table_name][row.key_value].add(reason)
    for table in Q.SHOP:
        stored = rows_of(spark.read.parquet(f"{source}/{table}.parquet"))
        names = S.SCHEMAS[table].fieldNames()
        for child, column, parent, _ in S.REFERENCES:
            if child == table:
                valid = {r[0] for r in rows_of(spark.read.parquet(f"{out}/{parent}.parquet"))}
                for row in stored:
                    value = row[names.index(column)]
                    if value is not None and value not in valid:
                        want[table][row[0]].add("parent")
        assert rejected[table] == want[table]
        kept = rows_of(spark.read.parquet(f"{out}/{table}.parquet"))
        assert sorted(kept, key=lambda r: r[0]) == sorted({r for r in stored if r[0] not in want[table]}, key=lambda r: r[0])
        aside = rows_of(spark.read.parquet(f"{out}/quarantine/{table}.parquet"))
        assert len(aside) == sum(r[0] in want[table] for r in stored)
        assert all(set(r[-1]) == want[table][r[0]] for r in aside)


def test_a_rejected_customer_takes_orders_and_lines_along(spark, tmp_path):
    """Made-up tables: customer 2 has no city."""
    day, price = dt.date(2024, 1, 1), Decimal("1.00")
    data = {
        "shop_customers": [(1, "A", "A", "a@x", "C", "S", day, None), (2, "B", "B", "b@x", None, "S", day, None)],
        "shop_products": [(7, "P", "c", "b", price, 1)],
        "shop_orders": [(10, 1, day, "Pending", price), (20, 2, day, "Pending", price)],
        "shop_order_items": [(100, 10, 7, 1, price, None), (200, 20, 7, 1, price, None), (200, 20, 7, 1, price, None)],
    }
    tables = {t: spark.createDataFrame(rows, S.SCHEMAS[t]) for t, rows in data.items()}
    found = rows_of(build_valid_tables(tables, str(tmp_path)))
    assert found == [("shop_customers", 2, ("required",)), ("shop_orders", 20, ("parent",)), ("shop_order_items", 200, ("parent",))]


def test_checked_rows_are_not_joined_after_they_are_combined(spark, sf0001):
    orders, customers = (read_table(spark, sf0001, t) for t in ("shop_orders", "shop_customers"))
    checked = checked_keys(orders, "shop_orders", {"customer_id": customers.select("customer_id").distinct()})
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")
