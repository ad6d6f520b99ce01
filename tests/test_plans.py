"""Plan checks: filters reach the Parquet scan, only the email fold key
runs Python, and fact tables are aggregated before joining dimensions."""

from __future__ import annotations

import pytest
from shop_data import data_dir

from shoplens.plans import listings, quality, reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF")
USES_FOLD_KEY = {"email_duplicates", "integrity_report"}


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for module in (reports, quality, listings):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = fn.__code__
                if code.co_argcount >= 2 and code.co_varnames[:2] == ("spark", "data_dir") and "out_dir" not in code.co_varnames:
                    yield name, fn


@pytest.mark.parametrize("name,fn", list(_jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_no_python_in_plan(spark, name, fn):
    plan = _plan(fn(spark, data_dir("sf0.001")))
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (name in USES_FOLD_KEY), name


def test_date_bounds_pushed(spark):
    d = data_dir("sf0.001")
    window = _plan(reports.orders_in_window_not_cancelled(spark, d))
    assert "GreaterThanOrEqual(order_date,2024-08-10)" in window and "LessThanOrEqual(order_date,2024-08-25)" in window
    since = _plan(reports.orders_since_date(spark, d))
    assert "GreaterThanOrEqual(order_date,2024-08-15)" in since
    state = _plan(reports.state_customers_joined_in_year(spark, d))
    assert "EqualTo(state,Lenko)" in state


def test_only_needed_columns_read(spark):
    plan = _plan(reports.order_status_revenue(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<status:string,total_amount:decimal(12,2)>" in plan


def test_lines_aggregated_before_dimension_join(spark):
    plan = _plan(reports.category_line_revenue(spark, data_dir("sf0.001")))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


@pytest.mark.parametrize("job", [reports.customers_full_join_orders, reports.customers_with_orders])
def test_outer_joins_built_from_splittable_parts(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "FullOuter" not in plan and "LeftOuter" not in plan and "RightOuter" not in plan
    assert "Inner" in plan and "LeftAnti" in plan


def test_right_join_reads_each_table_once(spark):
    plan = _plan(reports.customers_right_join_orders(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 2 and plan.count("RightOuter") == 1


def test_lines_split_reads_lines_once(spark):
    plan = _plan(quality.classify_order_lines(spark, data_dir("sf0.001")))
    assert plan.count("item_id:bigint") == 1
