"""Accounts, likely typing errors, subtotals, listing prices, known ids and the layout for two filters."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from shop_data import assert_same_rows, data_dir, duck_rows, norm, rows_of

from shoplens.functions.text import comparable_decimal
from shoplens.plans import accounts, known_ids, listings, sales, tables
from shoplens.sources.schemas import SCHEMAS

CASES = {
    "sales_subtotals": (sales.sales_subtotals, sales.SALES_SUBTOTALS_SQL),
    "listing_catalogue_prices": (listings.listing_catalogue_prices, listings.LISTING_CATALOGUE_PRICES_SQL),
    "incoming_ids_seen_before": (known_ids.incoming_ids_seen_before, known_ids.INCOMING_IDS_SEEN_BEFORE_SQL),
    "customers_two_filter_write": (tables.customers_two_filter_write, tables.CUSTOMERS_TWO_FILTER_WRITE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)


def plain(email: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", email.casefold()) if not unicodedata.category(c).startswith("M"))


def one_error(text: str, letters: set[str]) -> set[str]:
    """Every other text that a single typing error with one of ``letters`` makes of ``text``."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    made |= {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return made - {text}


def pairs_of(texts: set[str]) -> set[tuple[str, str]]:
    letters = {c for t in texts for c in t}
    return {(t, other) for t in texts for other in one_error(t, letters) & texts if t.encode() < other.encode()}


def test_typo_pairs_equal_brute_force(spark):
    """Made-up short texts, so that runs, swaps, empty and non-Latin texts all meet."""
    rng = random.Random(3)
    texts = {"".join(rng.choices("aabß\U0001f600 ", k=rng.randrange(6))) for _ in range(400)} | {"", "x" * 300, "x" * 301}
    frame = spark.createDataFrame([(t,) for t in sorted(texts)] * 2, "t string")
    assert sorted(rows_of(accounts.typo_pairs(frame, "t"))) == sorted(pairs_of(texts))


def test_entries_of_typo_pairs_are_not_broadcast(spark):
    pairs = accounts.typo_pairs(spark.range(100).selectExpr("concat('made-up-text-', id) as t"), "t")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_email_typo_pairs(spark, folder):
    users = defaultdict(set)
    for customer, email in duck_rows(data_dir(folder), "SELECT customer_id, email FROM shop_customers WHERE email IS NOT NULL"):
        users[plain(email)].add(customer)
    want = {(a, b, len(users[a]), len(users[b])) for a, b in pairs_of(set(users))}
    got = rows_of(accounts.email_typo_pairs(spark, data_dir(folder)))
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounts_equal_plain_merge(spark, folder, tmp_path):
    customers = duck_rows(data_dir(folder), "SELECT customer_id, email FROM shop_customers")
    account = {c: c for c, _ in customers}

    def root(c):
        while account[c] != c:
            c = account[c]
        return c

    first = {}
    for c, email in customers:
        if email is not None:
            a, b = sorted((root(c), root(first.setdefault(plain(email), c))))
            account[b] = a
    members, placed = defaultdict(set), defaultdict(set)
    orders = duck_rows(data_dir(folder), "SELECT * FROM shop_orders")
    for c in account:
        members[root(c)].add(c)
    moved = [(o, root(c) if c in account else c, *rest) for o, c, *rest in orders]
    for o, c, *_ in moved:
        placed[c].add(o)
    want = {(c, root(c), len(members[root(c)]), len(placed[root(c)])) for c in account}
    got = rows_of(accounts.customer_accounts_merge(spark, data_dir(folder), str(tmp_path / "out")))
    assert len(got) == len(want) and set(got) == want
    assert sorted(map(str, rows_of(spark.read.parquet(str(tmp_path / "out/orders"))))) == sorted(str(tuple(map(norm, r))) for r in moved)


def test_many_customers_of_one_email(spark):
    emails = spark.range(500).selectExpr("id as customer_id", "if(id % 7 = 3, 'b', 'a') as email").union(spark.sql("select 3L, 'a'"))
    found = accounts.components(accounts.shared_email_links(emails, parts=4))
    assert set(rows_of(found)) == {(i, 0) for i in range(500)}


def test_sale_of_several_versions_counts_once_in_a_row(spark, tmp_path):
    """Made-up shop: order 1 has two customers of one state, product 1 two categories, customer 3 two states."""
    frames = {
        "shop_customers": spark.sql("select * from values (1L, 'X'), (2L, 'X'), (3L, 'X'), (3L, cast(null as string)) t(customer_id, state)"),
        "shop_products": spark.sql("select * from values (1L, 'a'), (1L, 'b'), (2L, 'a') t(product_id, category)"),
        "shop_orders": spark.sql("select * from values (1L, 1L, date'2024-01-05'), (1L, 2L, date'2024-01-09'), (2L, 3L, null) t(order_id, customer_id, order_date)"),
        "shop_order_items": spark.sql(
            "select *, 10.00bd as unit_price, cast(null as decimal(5,2)) as discount_pct from values "
            "(1L, 1L, 1L, 1), (1L, 1L, 1L, 1), (2L, 1L, 2L, 2), (3L, 2L, 2L, 4), (4L, 9L, 1L, 8) t(item_id, order_id, product_id, quantity)"
        ),
    }
    for name, frame in frames.items():
        for field in known_schema(name):
            if field.name not in frame.columns:
                frame = frame.withColumn(field.name, F.lit(None).cast(field.dataType))
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r[:4]: r[4:] for r in rows_of(sales.sales_subtotals(spark, str(tmp_path)))}
    assert got["", None, None, None] == (3, 7, 70.0, 3)
    assert got["state", "X", None, None] == (3, 7, 70.0, 3)
    assert got["state", None, None, None] == (1, 4, 40.0, 1)
    assert got["category", None, "a", None] == (3, 7, 70.0, 3)
    assert got["category", None, "b", None] == (1, 1, 10.0, 2)
    assert got["month", None, None, dt.date(2024, 1, 1)] == (2, 3, 30.0, 2)
    assert got["month", None, None, None] == (1, 4, 40.0, 1)


def known_schema(name):
    return SCHEMAS[name].fields


def test_long_numbers_keep_their_order(spark):
    texts = ["-" + "9" * 60, "-1", "0.99", "0.99" + "0" * 40 + "1", "1.00", "1." + "0" * 60, " 1.5 ", "99999999.99", "1" + "0" * 45]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(comparable_decimal("t")).collect()]
    assert got == sorted(got) and got[2] < got[3] < got[4] == got[5]
    assert spark.sql("select '1,299' t").select(comparable_decimal("t")).first()[0] is None


def test_unmatched_lines_are_set_aside(spark, odd, tmp_path):
    listings.listing_catalogue_prices(spark, odd, str(tmp_path / "out"))
    sql = """SELECT * FROM product_listings WHERE product_id IS NULL OR NOT list_contains(
        (SELECT list(product_id::VARCHAR) FROM shop_products), regexp_replace(trim(product_id, ' '), '\\.0$', ''))"""
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/unmatched")), odd, sql)


def test_days_counted_one_after_another(spark, sf0001, tmp_path):
    days = sorted(r[0] for r in duck_rows(sf0001, "SELECT DISTINCT received_at::DATE FROM incoming_orders"))
    record = str(tmp_path / "record")
    for until in (days[0], days[len(days) // 2], None):
        counts = known_ids.count_new_days(spark, sf0001, record, until, ids_per_slot=50)
    assert_same_rows(counts, sf0001, known_ids.INCOMING_IDS_SEEN_BEFORE_SQL)


def test_few_ids_read_few_files_of_the_record(spark, tmp_path):
    ids = spark.range(-500, 9500).select(F.lit("incoming_orders").alias("table_name"), "id", F.lit(None).cast("date").alias("day"))
    known_ids.remember(ids, str(tmp_path / "ids"), 100)
    some = ids.where("id in (-3, 17, 950)")
    known = known_ids.known_among(spark, some, str(tmp_path / "ids"), 100)
    assert known.join(some, "id").count() == 3
    assert known.select(F.input_file_name()).distinct().count() == 3


def test_each_filter_alone_skips_most_files(spark, sf001, tmp_path):
    out = str(tmp_path / "customers")
    tables.customers_two_filter_write(spark, sf001, out)
    assert_same_rows(spark.read.parquet(out), sf001, "SELECT * FROM shop_customers")
    bounds = [f"{f}({c}) as {f}_{c}" for c in ("city", "join_date") for f in ("min", "max")]
    spark.read.parquet(out).withColumn("file", F.input_file_name()).createOrReplaceTempView("written")
    files = spark.sql(f"select file, {', '.join(bounds)} from written group by file")
    n = files.count()
    assert n > 40
    assert files.where("'Gatisol' between min_city and max_city").count() < n / 3
    assert files.where("max_join_date >= '2024-01-01' and min_join_date <= '2024-12-31'").count() < n / 2


def test_subtotals_are_not_shuffled_per_customer(spark):
    plan = sales.sales_subtotals(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not [k for k in keys if "grouped_by" in k and "customer_id" in k]
