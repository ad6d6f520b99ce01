"""Streaming jobs (against SQL, brute force, and a restart that must not
count twice) and the table-writing jobs (namespace load, clustered layout)."""

from __future__ import annotations

import unicodedata

import pytest
from shop_data import assert_same_rows, data_dir, rows_of, schema_of

from shoplens.plans import tables as T
from shoplens.streaming import incoming as S

CASES = {
    "incoming_orders_per_day_stream": (S.incoming_orders_per_day_stream, S.INCOMING_ORDERS_PER_DAY_STREAM_SQL,
                                       [("day", "date"), ("n_sends", "bigint"), ("n_batches", "bigint"),
                                        ("amount", "decimal(22,2)")]),
    "incoming_status_counts_stream": (S.incoming_status_counts_stream, S.INCOMING_STATUS_COUNTS_STREAM_SQL,
                                      [("status", "string"), ("n_sends", "bigint"), ("total_amount", "decimal(22,2)"),
                                       ("last_received_at", "timestamp_ntz")]),
    "product_stock_running_balance": (S.product_stock_running_balance, S.PRODUCT_STOCK_RUNNING_BALANCE_SQL,
                                      [("product_id", "bigint"), ("n_changes", "bigint"), ("net_change", "bigint"),
                                       ("stock_after", "bigint")]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_matches_sql_and_restarts(spark, name, folder, tmp_path):
    fn, sql, schema = CASES[name]
    d = data_dir(folder)
    out = str(tmp_path / "job")
    first = fn(spark, d, out_dir=out)
    assert schema_of(first) == schema
    assert_same_rows(first, d, sql)
    # Running again on the same checkpoint finds no new rows and counts none twice.
    assert_same_rows(fn(spark, d, out_dir=out), d, sql)


def _fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s.casefold()) if not unicodedata.category(c).startswith("M"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_signup_first_seen_brute_force(spark, folder, tmp_path):
    d = data_dir(folder)
    rows = [r for r in spark.read.parquet(f"{d}/customer_signups.parquet").collect() if r.email is not None]
    best, counts = {}, {}
    for r in rows:
        k = _fold(r.email)
        counts[k] = counts.get(k, 0) + 1
        cand = (r.received_at, r.customer_id, r.email)
        if k not in best or cand < best[k]:
            best[k] = cand
    want = sorted((e, c, t, counts[k]) for k, (t, c, e) in best.items())
    out = str(tmp_path / "job")
    got = S.signup_email_first_seen_stream(spark, d, out_dir=out)
    assert schema_of(got) == [("email", "string"), ("customer_id", "bigint"), ("received_at", "timestamp_ntz"),
                              ("n_rows", "bigint")]
    assert sorted(rows_of(got)) == want
    assert sorted(rows_of(S.signup_email_first_seen_stream(spark, d, out_dir=out))) == want


def test_shop_tables_load_replaces(spark, tmp_path):
    d = data_dir("odd")
    first = sorted(rows_of(T.shop_tables_load(spark, d, database="shop_test")))
    second = sorted(rows_of(T.shop_tables_load(spark, d, database="shop_test")))
    assert first == second
    want = {
        n: spark.read.parquet(f"{d}/{raw}.parquet").count()
        for raw, n in [("shop_customers", "customers"), ("shop_products", "products"),
                       ("shop_orders", "orders"), ("shop_order_items", "order_items")]
    }
    assert dict(first) == want
    assert spark.table("shop_test.orders").schema["total_amount"].dataType.simpleString() == "decimal(12,2)"


def test_clustered_write_prunes(spark, tmp_path):
    d = data_dir("odd")
    out = str(tmp_path / "orders")
    got = T.orders_clustered_write(spark, d, out_dir=out)
    assert_same_rows(got, d, T.ORDERS_CLUSTERED_WRITE_SQL)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Delivered" in plan
    assert "GreaterThanOrEqual(order_date" in plan
    # Every stored row, NULL status included, is in the written folder.
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{d}/shop_orders.parquet").count()


def test_stream_apply_matches_batch_apply(spark, tmp_path):
    from shoplens.plans import changes as C
    from shoplens.streaming import orders as O

    d = data_dir("odd")
    batch = C.order_change_batches_apply(spark, d, out_dir=str(tmp_path / "batch"))
    out = str(tmp_path / "stream")
    streamed = O.order_change_stream_apply(spark, d, out_dir=out)
    assert schema_of(streamed) == [("batch_id", "bigint"), ("received_at", "timestamp_ntz"), ("applied", "boolean"),
                                   ("n_lines", "bigint"), ("epoch", "int")]
    # All sends arrive in one micro-batch here, so the stream decides like the batch job.
    headers = spark.read.parquet(f"{d}/incoming_orders.parquet").select("batch_id", "received_at")
    want = sorted(rows_of(batch.join(headers, ["batch_id", "received_at"], "left_semi")))
    assert sorted(r[:4] for r in rows_of(streamed)) == want
    # A restart finds nothing new and changes nothing.
    again = O.order_change_stream_apply(spark, d, out_dir=out)
    assert sorted(rows_of(again)) == sorted(rows_of(streamed))
    tables = O.current_tables(spark, d, out)
    applied = sum(1 for r in want if r[2])
    assert tables["orders"].count() == spark.read.parquet(f"{d}/shop_orders.parquet").count() + applied


def test_keyed_aggregate_snapshots_over_many_epochs(spark, tmp_path):
    from pyspark.sql import functions as F

    from shoplens.sources.schemas import STOCK_ADJUSTMENTS
    from shoplens.streaming.keyed import latest_per_key, run_keyed_aggregate

    d = data_dir("odd")
    rows = spark.read.parquet(f"{d}/stock_adjustments.parquet")
    parts = str(tmp_path / "parts")
    rows.repartition(5).write.parquet(parts)
    stream = spark.readStream.schema(STOCK_ADJUSTMENTS).option("maxFilesPerTrigger", 1).parquet(parts)
    sink = str(tmp_path / "sink")
    run_keyed_aggregate(stream, [F.col("product_id")],
                        [F.count(F.lit(1)).alias("n"), F.sum("qty_change").cast("bigint").alias("net")],
                        sink, str(tmp_path / "ck"), snapshot_every=2)
    import os

    assert len(os.listdir(f"{sink}/changes")) >= 5
    assert any(name.startswith("epoch=") for name in os.listdir(f"{sink}/snapshots"))
    got = sorted(rows_of(latest_per_key(spark, sink, ["product_id"])))
    want = sorted(rows_of(rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"),
                                                          F.sum("qty_change").cast("bigint").alias("net"))))
    assert got == want


def test_stream_apply_across_micro_batches(spark, tmp_path):
    import shutil

    from pyspark.sql import functions as F

    from shoplens.plans import changes as C
    from shoplens.streaming import orders as O

    src = data_dir("odd")
    d = tmp_path / "data"
    d.mkdir()
    for name in ["shop_customers", "shop_products", "shop_orders", "shop_order_items",
                 "incoming_order_items", "stock_adjustments"]:
        shutil.copy(f"{src}/{name}.parquet", d / f"{name}.parquet")
    headers = spark.read.parquet(f"{src}/incoming_orders.parquet")
    cuts = headers.selectExpr("percentile_approx(received_at, array(0.33, 0.66))").collect()[0][0]
    bounds = [None, *cuts, None]
    for i in range(3):
        part = headers
        if bounds[i] is not None:
            part = part.where(F.col("received_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("received_at") < F.lit(bounds[i + 1]))
        part.coalesce(1).write.mode("append").parquet(str(d / "incoming_orders.parquet"))
    streamed = O.order_change_stream_apply(spark, str(d), out_dir=str(tmp_path / "stream"), max_files_per_trigger=1)
    assert streamed.select("epoch").distinct().count() == 3
    batch = C.order_change_batches_apply(spark, str(d), out_dir=str(tmp_path / "batch"))
    with_header = batch.join(headers.select("batch_id", "received_at"), ["batch_id", "received_at"], "left_semi")
    assert sorted(r[:4] for r in rows_of(streamed)) == sorted(rows_of(with_header))


def test_stream_apply_restarts_after_stop(spark, tmp_path):
    import shutil

    from pyspark.sql import functions as F

    from shoplens.plans import changes as C
    from shoplens.streaming import orders as O

    src = data_dir("sf0.001")
    d = tmp_path / "data"
    d.mkdir()
    for name in ["shop_customers", "shop_products", "shop_orders", "shop_order_items",
                 "incoming_order_items", "stock_adjustments"]:
        shutil.copy(f"{src}/{name}.parquet", d / f"{name}.parquet")
    headers = spark.read.parquet(f"{src}/incoming_orders.parquet")
    cut = headers.selectExpr("percentile_approx(received_at, 0.5)").collect()[0][0]
    target = str(d / "incoming_orders.parquet")
    out = str(tmp_path / "stream")
    headers.where(F.col("received_at") < F.lit(cut)).coalesce(1).write.parquet(target)
    first = O.order_change_stream_apply(spark, str(d), out_dir=out)
    assert first.select("epoch").distinct().count() == 1
    # The stream stops; later sends arrive; the restarted stream takes only those.
    headers.where(F.col("received_at") >= F.lit(cut)).coalesce(1).write.mode("append").parquet(target)
    resumed = O.order_change_stream_apply(spark, str(d), out_dir=out)
    assert resumed.select("epoch").distinct().count() == 2
    assert resumed.count() == headers.count()
    batch = C.order_change_batches_apply(spark, str(d), out_dir=str(tmp_path / "batch"))
    assert sorted(r[:4] for r in rows_of(resumed)) == sorted(rows_of(batch))


def test_keyed_stream_restarts_after_stop(spark, tmp_path):
    from pyspark.sql import functions as F

    src = data_dir("odd")
    d = tmp_path / "data"
    d.mkdir()
    headers = spark.read.parquet(f"{src}/incoming_orders.parquet")
    cut = headers.selectExpr("percentile_approx(received_at, 0.5)").collect()[0][0]
    target = str(d / "incoming_orders.parquet")
    out = str(tmp_path / "job")
    headers.where(F.col("received_at") < F.lit(cut)).coalesce(1).write.parquet(target)
    S.incoming_orders_per_day_stream(spark, str(d), out_dir=out)
    headers.where(F.col("received_at") >= F.lit(cut)).coalesce(1).write.mode("append").parquet(target)
    got = S.incoming_orders_per_day_stream(spark, str(d), out_dir=out)
    assert_same_rows(got, src, S.INCOMING_ORDERS_PER_DAY_STREAM_SQL)


def test_continuous_stream_keeps_running(spark, tmp_path):
    d = data_dir("sf0.001")
    got = S.incoming_status_counts_stream(spark, d, out_dir=str(tmp_path / "job"), trigger_every="1 second")
    running = [q for q in spark.streams.active if q.name and q.name.startswith("shoplens_")]
    try:
        assert len(running) == 1 and running[0].isActive
        assert_same_rows(got, d, S.INCOMING_STATUS_COUNTS_STREAM_SQL)
    finally:
        for q in running:
            q.stop()
    assert not [q for q in spark.streams.active if q.name and q.name.startswith("shoplens_")]
