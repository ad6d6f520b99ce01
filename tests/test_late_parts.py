"""Streamed order sends whose lines and stock changes arrive after their headers."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F
from shop_data import data_dir, rows_of

from shoplens.plans import changes as C
from shoplens.streaming import orders as O

SHOP = ["shop_customers", "shop_products", "shop_orders", "shop_order_items", "incoming_orders"]


def test_sends_wait_for_their_parts(spark, tmp_path):
    source, d, out = data_dir("sf0.001"), tmp_path / "data", str(tmp_path / "stream")
    d.mkdir()
    for name in SHOP:
        shutil.copy(f"{source}/{name}.parquet", d / f"{name}.parquet")
    headers = spark.read.parquet(f"{source}/incoming_orders.parquet")
    cut = F.lit(headers.selectExpr("percentile_approx(received_at, 0.5)").first()[0])

    def arrive(table, condition):
        rows = spark.read.parquet(f"{source}/{table}.parquet").where(condition)
        rows.coalesce(1).write.mode("append").parquet(str(d / f"{table}.parquet"))

    early, late = F.col("received_at") < cut, F.col("received_at") >= cut
    arrive("incoming_order_items", early)
    arrive("stock_adjustments", early)
    first = O.order_change_stream_apply(spark, str(d), out_dir=out)
    assert first.count() == headers.where(early).count() and first.where(late).isEmpty()
    arrive("incoming_order_items", late)
    second = O.order_change_stream_apply(spark, str(d), out_dir=out)
    assert second.count() == first.count()
    waiting = O.waiting_sends(spark, str(d), out)
    assert waiting.where("has_order and n_lines > 0 and n_changes = 0").count() == waiting.count() == headers.where(late).count()
    arrive("stock_adjustments", late)
    last = O.order_change_stream_apply(spark, str(d), out_dir=out)
    batch = C.order_change_batches_apply(spark, str(d), out_dir=str(tmp_path / "batch"))
    assert sorted(r[:4] for r in rows_of(last)) == sorted(rows_of(batch))
    assert O.waiting_sends(spark, str(d), out).isEmpty()
    for name, table in O.current_tables(spark, str(d), out).items():
        assert sorted(map(str, rows_of(table))) == sorted(map(str, rows_of(spark.read.parquet(str(tmp_path / "batch" / name)))))
