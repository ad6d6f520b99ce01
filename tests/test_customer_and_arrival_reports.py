"""Reports on arrivals, baskets, customers and exports, compared with SQL and with plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from shop_data import assert_same_rows, data_dir, duck, rows_of

from shoplens.plans import arrivals, baskets, customers, exports

CASES = {
    "products_bought_together": (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "late_send_report": (arrivals.late_send_report, arrivals.LATE_SEND_REPORT_SQL),
    "customer_value_segments": (customers.customer_value_segments, customers.CUSTOMER_VALUE_SEGMENTS_SQL),
    "customer_cohort_retention": (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("cell", [200, 7])
def test_companions_of_a_very_large_order(spark, cell):
    rng = random.Random(5)
    orders = {i: set(rng.choices(range(40), k=rng.choice([1, 2, 5]))) for i in range(100)} | {100: set(range(60))}
    rows = [(o, p) for o, products in orders.items() for p in products for _ in range(rng.choice([1, 3]))] + [(None, 1), (5, None)]
    together = Counter(pair for products in orders.values() for pair in itertools.permutations(products, 2))
    n = Counter(p for products in orders.values() for p in products)
    ranked = defaultdict(list)
    for (a, b), both in together.items():
        ranked[a].append((-both / (n[a] + n[b] - both), b, both))
    want = {(a, i, b, both, -share) for a, found in ranked.items() for i, (share, b, both) in enumerate(sorted(found)[:5], 1)}
    lines = spark.createDataFrame(rows, "order_id long, product_id long").repartition(3)
    assert set(rows_of(baskets.frequent_companions(lines, 5, cell))) == want


def test_late_sends_over_many_ranges(spark, tmp_path):
    """Made-up sends, with gaps, repeats and equal times, over a change of the clocks."""
    rng = random.Random(9)
    start = dt.datetime(2026, 3, 28, 12)
    rows = [(rng.randrange(300) * 7, start + dt.timedelta(minutes=rng.randrange(3000) / 2)) for _ in range(400)]
    want = defaultdict(lambda: [0, 0, 0, []])
    for batch, at in rows:
        overtaken = min((t for b, t in rows if b > batch), default=None)
        day = want[at.date()]
        day[0] += 1
        if overtaken and at > overtaken:
            day[1] += 1
            day[2] += any(b == batch and t < at for b, t in rows)
            day[3].append((at - overtaken).total_seconds())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sends = spark.createDataFrame(rows, "batch_id long, received_at timestamp_ntz")
        got = {r[0]: r[1:] for r in rows_of(arrivals.late_sends(sends, str(tmp_path / "ranges")))}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.keys() == want.keys()
    for day, (n, late, resent, delays) in want.items():
        assert got[day][:3] == (n, late, resent)
        assert got[day][3:] == (pytest.approx(sum(delays) / late), max(delays)) if late else (None, None)


def test_retention_laws(spark, sf001):
    rows = customers.customer_cohort_retention(spark, sf001).collect()
    first = [r for r in rows if r.months_since == 0]
    assert all(r.retention == 1 for r in first)
    used = spark.read.parquet(f"{sf001}/shop_orders.parquet").where("customer_id is not null and order_date is not null")
    assert sum(r.n_customers for r in first) == used.select("customer_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_equals_exact_counts(spark, folder):
    con, d = duck(data_dir(folder)), data_dir(folder)
    for r in exports.export_column_profile(spark, d).collect():
        c = f'"{r.column_name}"'
        want = con.execute(f"SELECT COUNT(*), COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}), MIN({c})::VARCHAR, MAX({c})::VARCHAR FROM {r.table_name}").fetchone()
        assert (r.n_rows, r.n_null, r.min_value, r.max_value) == (*want[:2], *want[3:])
        assert abs(r.approx_distinct - want[2]) <= 0.05 * want[2]


def test_profile_shows_added_and_changed_columns(spark):
    df = spark.range(3).select(
        F.col("id").cast("string").alias("amount"), F.array(F.col("id")).alias("tags"), F.create_map(F.lit("a"), "id").alias("a.b"), F.lit(None).alias("none")
    )
    got = [tuple(r)[1:] for r in exports.profile_columns(df, "t").collect()]
    assert got == [
        (1, "amount", "string", 3, 0, 3.0, "0", "2"),
        (2, "tags", "array<bigint>", 3, 0, 3.0, "[0]", "[2]"),
        (3, "a.b", "map<string,bigint>", 3, 0, 3.0, '{"a":0}', '{"a":2}'),
        (4, "none", "void", 3, 3, 0.0, None, None),
    ]
    assert exports.profile_columns(df.where("false"), "t").count() == 4
