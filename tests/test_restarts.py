"""Jobs run again in their default folder: new files, and a stop half-way."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from shop_data import data_dir, rows_of

from shoplens.operators import changes as X
from shoplens.plans import changes, listings
from shoplens.plans.tables import clustered_write
from shoplens.sources.tables import stream_dir
from shoplens.streaming import incoming


def _copy(tmp_path, name="sf0.001"):
    folder = tmp_path / "data"
    folder.mkdir()
    for file in os.listdir(data_dir(name)):
        if file.startswith(("shop_", "incoming_", "stock_", "customer_signups", "product_")):
            shutil.copy(os.path.join(data_dir(name), file), folder / file)
    return folder


def test_new_files_are_decided_in_the_default_folder(spark, tmp_path):
    folder = _copy(tmp_path)
    sends = spark.read.parquet(data_dir("sf0.001") + "/incoming_orders.parquet")
    signups = spark.read.parquet(data_dir("sf0.001") + "/customer_signups.parquet")
    middle = sends.agg(F.expr("percentile_approx(batch_id, 0.5)")).first()[0]
    for frame, name in ((sends.where(F.col("batch_id") <= middle), "incoming_orders"), (signups.where("customer_id % 2 = 0"), "customer_signups")):
        (folder / f"{name}.parquet").rename(tmp_path / name)
        frame.write.parquet(str(folder / f"{name}.parquet"))
    jobs = (changes.order_change_batches_apply, changes.customer_signup_batches_apply)
    before = [sorted(rows_of(job(spark, str(folder)))) for job in jobs]
    sends.where(F.col("batch_id") > middle).write.mode("append").parquet(str(folder / "incoming_orders.parquet"))
    signups.where("customer_id % 2 = 1").write.mode("append").parquet(str(folder / "customer_signups.parquet"))
    after = [sorted(rows_of(job(spark, str(folder)))) for job in jobs]
    whole = [sorted(rows_of(job(spark, data_dir("sf0.001"), out_dir=str(tmp_path / job.__name__)))) for job in jobs]
    assert after == whole
    assert before[0] != after[0] and before[1] != after[1]


def test_streamed_counts_follow_added_and_replaced_files(spark, tmp_path):
    sends = spark.read.parquet(data_dir("sf0.001") + "/incoming_orders.parquet")
    middle = sends.agg(F.expr("percentile_approx(batch_id, 0.5)")).first()[0]
    early, late = sends.where(F.col("batch_id") <= middle), sends.where(F.col("batch_id") > middle)
    table = str(tmp_path / "incoming_orders.parquet")

    def counted():
        return sum(r["n_sends"] for r in incoming.incoming_status_counts_stream(spark, str(tmp_path)).collect())

    early.coalesce(1).write.parquet(table)
    assert counted() == early.count()
    late.coalesce(1).write.mode("append").parquet(table)
    folders = len(os.listdir(stream_dir(spark, "incoming_status_counts_stream", str(tmp_path), ["incoming_orders"]) + "/.."))
    assert counted() == counted() == sends.count()
    assert folders == 1
    sends.limit(7).coalesce(1).write.parquet(str(tmp_path / "other"))
    part = next(f for f in sorted(os.listdir(table)) if f.startswith("part-"))
    replacement = next(f for f in os.listdir(tmp_path / "other") if f.startswith("part-"))
    left = sum(spark.read.parquet(f"{table}/{f}").count() for f in os.listdir(table) if f.startswith("part-") and f != part)
    (tmp_path / "other" / f".{replacement}.crc").replace(f"{table}/.{part}.crc")
    (tmp_path / "other" / replacement).replace(f"{table}/{part}")
    assert counted() == left + 7


def test_half_written_round_is_decided_again(spark, tmp_path):
    units = spark.range(40).select(F.col("id").alias("unit"), F.col("id").alias("seq"), F.lit(True).alias("ok"))
    claims = units.select("unit", "seq", (F.col("unit") % 7).alias("key"))
    work = str(tmp_path / "work")

    def decided():
        return sorted(rows_of(X.decide_in_order(spark, units, ["unit"], [(claims, "key")], None, None, work)))

    whole = decided()
    assert sum(r[2] for r in whole) == 7
    os.rename(f"{work}/round=00000/_SUCCESS", tmp_path / "marker")
    parts = [f for f in os.listdir(f"{work}/round=00000") if f.startswith("part-")]
    for part in parts[1:]:
        os.rename(f"{work}/round=00000/{part}", tmp_path / part)
    assert decided() == whole


def test_schema_and_shape_as_stored(spark, tmp_path):
    export = spark.read.parquet(data_dir("sf0.001") + "/product_listings.parquet")
    export = export.withColumn("line_no", F.col("line_no").cast("int")).withColumn("added", F.lit(1.5))
    export.write.parquet(str(tmp_path / "product_listings.parquet"))
    got = rows_of(listings.listing_schema(spark, str(tmp_path)))
    assert len(got) == 12 and (1, "line_no", "int") in got and (12, "added", "double") in got
    assert rows_of(listings.listing_shape(spark, str(tmp_path))) == [(export.count(), 12)]


def test_busy_day_is_spread_over_files(spark, tmp_path):
    orders = spark.range(10_000).select(
        F.col("id").alias("order_id"), F.lit("Delivered").alias("status"),
        F.when(F.col("id") % 10 < 6, F.lit("2025-03-01")).otherwise(F.date_add(F.lit("2025-01-01"), (F.col("id") % 300).cast("int")).cast("string")).cast("date").alias("order_date"),
    )
    clustered_write(orders, str(tmp_path / "out"), "status", "order_date", "order_id", 8)
    day = spark.read.parquet(str(tmp_path / "out")).where("order_date = date'2025-03-01'")
    sizes = [r[1] for r in day.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 3000
    assert "EqualTo(order_date,2025-03-01)" in day._jdf.queryExecution().executedPlan().toString()
