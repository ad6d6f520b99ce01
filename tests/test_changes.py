"""Change jobs: SQL checks for the plain changes and per-send rule lists,
and a one-send-at-a-time replay in plain Python as the brute-force check of
the ordered, all-or-nothing application."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest
from shop_data import assert_same_rows, data_dir, rows_of, schema_of

from shoplens.operators import changes as X
from shoplens.plans import changes as P
from shoplens.sources import schemas as S

CASES = {
    "incoming_order_defaults": (P.incoming_order_defaults, P.INCOMING_ORDER_DEFAULTS_SQL,
                                [("batch_id", "bigint"), ("received_at", "timestamp_ntz"), ("order_id", "bigint"),
                                 ("status", "string"), ("order_date", "date"), ("item_id", "bigint"),
                                 ("discount_pct", "decimal(5,2)")]),
    "orders_append_rows": (P.orders_append_rows, P.ORDERS_APPEND_ROWS_SQL,
                           [("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
                            ("status", "string"), ("total_amount", "decimal(12,2)")]),
    "stock_decrement_update": (P.stock_decrement_update, P.STOCK_DECREMENT_UPDATE_SQL,
                               [("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
                                ("brand", "string"), ("unit_price", "decimal(10,2)"), ("stock_qty", "int")]),
    "incoming_order_checks": (P.incoming_order_checks, P.INCOMING_ORDER_CHECKS_SQL,
                              [("batch_id", "bigint"), ("received_at", "timestamp_ntz"),
                               ("failed", "array<string>")]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_job_matches_sql(spark, name, folder):
    fn, sql, schema = CASES[name]
    d = data_dir(folder)
    df = fn(spark, d)
    assert schema_of(df) == schema
    assert_same_rows(df, d, sql)


def _table(spark, d, name):
    return [r.asDict() for r in spark.read.parquet(f"{d}/{name}.parquet").collect()]


def replay_order_sends(spark, d, as_of=P.AS_OF):
    """Apply sends one at a time, exactly as the rules read."""
    orders = {r["order_id"] for r in _table(spark, d, "shop_orders")}
    items = {r["item_id"] for r in _table(spark, d, "shop_order_items")}
    customers = {r["customer_id"] for r in _table(spark, d, "shop_customers")}
    stock_rows = defaultdict(set)
    for r in _table(spark, d, "shop_products"):
        stock_rows[r["product_id"]].add(r["stock_qty"])
    products = set(stock_rows)
    stock = {p: next(iter(v)) for p, v in stock_rows.items() if len(v) == 1}
    disagree = {p for p, v in stock_rows.items() if len(v) > 1}
    head = {(r["batch_id"], r["received_at"]): r for r in _table(spark, d, "incoming_orders")}
    lines, changes = defaultdict(list), defaultdict(lambda: defaultdict(int))
    for r in _table(spark, d, "incoming_order_items"):
        lines[(r["batch_id"], r["received_at"])].append(r)
    for r in _table(spark, d, "stock_adjustments"):
        changes[(r["batch_id"], r["received_at"])][r["product_id"]] += r["qty_change"]
    keys = set(head) | set(lines) | set(changes)
    out = {}
    for k in sorted(keys, key=lambda k: (k[1], k[0])):
        o = head.get(k)
        ok = o is not None
        if ok:
            status = o["status"] if o["status"] is not None else "Pending"
            ok = (o["order_id"] not in orders and o["customer_id"] in customers and status in S.ORDER_STATUSES
                  and o["total_amount"] >= 0)
        seen = defaultdict(int)
        for ln in lines[k]:
            seen[ln["item_id"]] += 1
        for ln in lines[k]:
            disc = ln["discount_pct"] if ln["discount_pct"] is not None else Decimal(0)
            ok = ok and (ln["item_id"] not in items and seen[ln["item_id"]] == 1
                         and o is not None and ln["order_id"] == o["order_id"] and ln["product_id"] in products
                         and ln["quantity"] > 0 and ln["unit_price"] > 0 and 0 <= disc <= 100)
        for p, c in changes[k].items():
            if p in disagree:
                ok = False
            elif stock.get(p) is not None and stock[p] + c < 0:
                ok = False
        if ok:
            orders.add(o["order_id"])
            items.update(ln["item_id"] for ln in lines[k])
            for p, c in changes[k].items():
                if stock.get(p) is not None:
                    stock[p] += c
        out[k] = (ok, len(lines[k]))
    return out, stock


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_sends_match_sequential_replay(spark, folder, tmp_path):
    d = data_dir(folder)
    out = str(tmp_path / "apply")
    got = P.order_change_batches_apply(spark, d, out_dir=out)
    assert schema_of(got) == [("batch_id", "bigint"), ("received_at", "timestamp_ntz"), ("applied", "boolean"),
                              ("n_lines", "bigint")]
    want, final_stock = replay_order_sends(spark, d)
    assert {(r.batch_id, r.received_at): (r.applied, r.n_lines) for r in got.collect()} == want
    applied = sum(1 for ok, _ in want.values() if ok)
    assert 0 < applied < len(want)
    products = spark.read.parquet(f"{out}/products")
    for r in products.collect():
        if r.product_id in final_stock:
            assert r.stock_qty == final_stock[r.product_id]
    stored_orders = spark.read.parquet(f"{d}/shop_orders.parquet").count()
    assert spark.read.parquet(f"{out}/orders").count() == stored_orders + applied
    # A rerun over the same folder applies nothing twice.
    again = P.order_change_batches_apply(spark, d, out_dir=out)
    assert sorted(rows_of(again)) == sorted(rows_of(got))
    assert spark.read.parquet(f"{out}/orders").count() == stored_orders + applied


def test_resume_from_stored_rounds(spark, tmp_path):
    d = data_dir("sf0.001")
    out = str(tmp_path / "apply")
    sends = P.OrderSends.from_folder(spark, d)
    first = P.decide_order_sends(spark, sends, f"{out}/rounds")
    # Stopping after the rounds and starting again finds them and agrees.
    resumed = P.order_change_batches_apply(spark, d, out_dir=out)
    assert sorted((r.batch_id, r.received_at, r.applied) for r in first.collect()) == sorted(
        (r.batch_id, r.received_at, r.applied) for r in resumed.collect()
    )


def _fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s.casefold()) if not unicodedata.category(c).startswith("M"))


def replay_signups(spark, d):
    stored = _table(spark, d, "shop_customers")
    ids = {r["customer_id"] for r in stored}
    emails = {_fold(r["email"]) for r in stored if r["email"] is not None}
    batches = defaultdict(list)
    for r in _table(spark, d, "customer_signups"):
        batches[r["batch_id"]].append(r)
    out = {}
    for b in sorted(batches):
        rows = batches[b]
        id_count = defaultdict(int)
        key_count = defaultdict(int)
        for r in rows:
            id_count[r["customer_id"]] += 1
            if r["email"] is not None:
                key_count[_fold(r["email"])] += 1
        ok = True
        for r in rows:
            if r["customer_id"] in ids or id_count[r["customer_id"]] > 1:
                ok = False
            if any(r[c] is None for c in S.REQUIRED["shop_customers"]):
                ok = False
            if any(r[c] is not None and len(r[c]) > n for c, n in S.WIDTHS["shop_customers"].items()):
                ok = False
            if r["email"] is not None and (_fold(r["email"]) in emails or key_count[_fold(r["email"])] > 1):
                ok = False
        if ok:
            ids.update(r["customer_id"] for r in rows)
            emails.update(_fold(r["email"]) for r in rows)
        out[b] = (ok, len(rows))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_signup_batches_match_sequential_replay(spark, folder, tmp_path):
    d = data_dir(folder)
    out = str(tmp_path / "signups")
    got = P.customer_signup_batches_apply(spark, d, out_dir=out)
    assert schema_of(got) == [("batch_id", "bigint"), ("applied", "boolean"), ("n_rows", "bigint")]
    want = replay_signups(spark, d)
    assert {r.batch_id: (r.applied, r.n_rows) for r in got.collect()} == want
    customers = spark.read.parquet(f"{out}/customers")
    added = sum(n for ok, n in want.values() if ok)
    assert customers.count() == spark.read.parquet(f"{d}/shop_customers.parquet").count() + added
    assert customers.columns == S.CUSTOMERS.fieldNames()


def test_key_conflicts_chain(spark, tmp_path):
    # Three batches claim the same key; the first fails on its own, so the
    # second applies and the third is rejected.
    units = spark.createDataFrame([(1, 1, False), (2, 2, True), (3, 3, True), (4, 4, True)],
                                  "batch_id bigint, seq bigint, ok boolean")
    claims = spark.createDataFrame([(1, 1, "k"), (2, 2, "k"), (3, 3, "k"), (4, 4, "z")],
                                   "batch_id bigint, seq bigint, key string")
    got = X.decide_in_order(spark, units, ["batch_id"], [(claims, "key")], None, None, str(tmp_path / "r"))
    assert sorted((r.batch_id, r.applied) for r in got.collect()) == [(1, False), (2, True), (3, False), (4, True)]


def test_stock_running_bounds(spark, tmp_path):
    # Made-up stock moves of one product with stock 1: a sale, a sale that
    # must fail, a restock, then a sale that can go through again.
    units = spark.createDataFrame([(i, i, True) for i in range(1, 6)], "batch_id bigint, seq bigint, ok boolean")
    moves = [(1, -1), (2, -1), (3, 5), (4, -3), (5, -3)]
    changes = spark.createDataFrame([(b, b, (b - 1) // 2, 7, c) for b, c in moves],
                                    "batch_id bigint, seq bigint, bucket int, product_id bigint, change bigint")
    stock = spark.createDataFrame([(7, 1)], "product_id bigint, stock bigint")
    got = X.decide_in_order(spark, units, ["batch_id"], [], changes, stock, str(tmp_path / "r"))
    assert sorted((r.batch_id, r.applied) for r in got.collect()) == [
        (1, True), (2, False), (3, True), (4, True), (5, False)]


def test_prior_sums_two_level(spark):
    rows = [(1, b, s, v) for b in range(3) for s, v in enumerate([1, 2, 3])]
    df = spark.createDataFrame(rows, "k bigint, bucket int, s int, v bigint")
    got = sorted(rows_of(X.prior_sums(df, "k", "bucket", ["s"], ["v"]).select("bucket", "s", "prior_v")))
    assert got == [(b, s, 6 * b + [0, 1, 3][s]) for b in range(3) for s in range(3)]


def test_time_bucket_is_monotone(spark):
    import datetime as dt

    stamps = [dt.datetime(2026, 3, 29, 1, 59, 59), dt.datetime(2026, 3, 29, 2, 30), dt.datetime(2026, 3, 29, 3, 10),
              dt.datetime(2026, 10, 25, 2, 30), dt.datetime(2027, 1, 1, 0, 0, 1)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    for width in (60, 3600, 86400):
        got = [r[0] for r in df.select(X.time_bucket("ts", width)).collect()]
        assert got == sorted(got)
        assert got[0] == int((stamps[0] - dt.datetime(1970, 1, 1)).total_seconds()) // width


def test_rounds_read_only_what_can_fail(spark, tmp_path):
    """Made-up units: 1 and 2 claim one key, and only product 1 can run out."""
    units = spark.sql("select id as unit, id as seq, true as ok from range(1, 4)")
    claims = spark.sql("select * from values (1L, 1L, 7L), (2L, 2L, 7L), (3L, 3L, 8L) t(unit, seq, k)")
    changes = spark.sql("select *, 0L as bucket from values (1L, 1L, 1L, -5L), (2L, 2L, 2L, -1L), (3L, 3L, 1L, -6L) t(unit, seq, product_id, change)")
    stock = spark.sql("select * from values (1L, 10L), (2L, 10L) t(product_id, stock)")
    decided = X.decide_in_order(spark, units, ["unit"], [(claims, "k")], changes, stock, str(tmp_path))
    assert sorted(rows_of(decided)) == [(1, 1, True), (2, 2, False), (3, 3, False)]
    assert {r.unit for r in spark.read.parquet(f"{tmp_path}/claims").collect()} == {1, 2}
    assert {r.product_id for r in spark.read.parquet(f"{tmp_path}/stock_changes").collect()} == {1}
