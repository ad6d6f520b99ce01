"""A record of the ids that are known, so that new arrivals are checked without rereading the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.quality import union_all
from shoplens.sources.tables import fresh_dir, is_complete, read_table

# Incoming table -> (its shop table, their id).
ARRIVALS = {
    "incoming_orders": ("shop_orders", "order_id"),
    "incoming_order_items": ("shop_order_items", "item_id"),
    "customer_signups": ("shop_customers", "customer_id"),
}
SLOTS = 4096


def remember(ids: DataFrame, folder: str, ids_per_slot: int) -> None:
    """Add ``ids`` (table_name, id, day) to the record in ``folder``.

    The record is split by table and slot.  A slot holds ``ids_per_slot`` neighbouring ids; after the last slot, the
    first is used again, so any ids, however far apart, need at most 4,096 slots.
    """
    slotted = ids.withColumn("slot", _slot(ids_per_slot))
    slotted.repartition("table_name", "slot").sortWithinPartitions("table_name", "slot", "id").write.mode("append").partitionBy("table_name", "slot").parquet(folder)


def _slot(ids_per_slot: int) -> F.Column:
    return F.pmod(F.floor(F.col("id") / ids_per_slot), F.lit(SLOTS)).cast("int")


def known_among(spark: SparkSession, ids: DataFrame, folder: str, ids_per_slot: int) -> DataFrame:
    """The part of the record in ``folder`` that can hold ``ids``: only files of their slots are read."""
    slots = ids.select("table_name", _slot(ids_per_slot).alias("slot")).groupBy("table_name").agg(F.collect_set("slot").alias("slots"))
    wanted = F.lit(False)
    for row in slots.collect():
        wanted = wanted | ((F.col("table_name") == row.table_name) & F.col("slot").isin(row.slots))
    return spark.read.schema("id long, day date, table_name string, slot int").parquet(folder).where(wanted)


def count_new_days(
    spark: SparkSession, data_dir: str, record_dir: str, until: dt.date | None = None, ids_per_slot: int = 10_000_000
) -> DataFrame:
    """Count the arrivals of each day since the last call, up to ``until``, and add their ids to the record in ``record_dir``.

    The first call records the ids of the shop tables; later ones read the new days' arrivals and the
    parts of the record where their ids can be.  Returns the counts of all days so far.
    A call that was cut short can be repeated: an id's first day stays the same however often it is recorded.
    """
    record, counts = f"{record_dir}/ids", f"{record_dir}/counts"
    if not is_complete(spark, f"{record_dir}/begun"):
        stored = [
            read_table(spark, data_dir, shop).select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.lit(None).cast("date").alias("day"))
            for name, (shop, key) in ARRIVALS.items()
        ]
        remember(union_all(stored).distinct(), record, ids_per_slot)
        spark.range(1).write.mode("overwrite").parquet(f"{record_dir}/begun")
    last = spark.read.parquet(counts).agg(F.max("day")).first()[0] if is_complete(spark, counts) else None
    arrived = []
    for name, (_, key) in ARRIVALS.items():
        rows = read_table(spark, data_dir, name)
        if last:
            rows = rows.where(F.col("received_at") >= F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
        if until:
            rows = rows.where(F.col("received_at") < F.lit(until + dt.timedelta(days=1)).cast("timestamp_ntz"))
        arrived.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.to_date("received_at").alias("day")))
    arrived = union_all(arrived).distinct()
    known = known_among(spark, arrived, record, ids_per_slot)

    both = arrived.select("*", F.lit(False).alias("old")).unionByName(known.select("table_name", "id", "day", F.lit(True).alias("old")))
    per_id = both.groupBy("table_name", "id").agg(
        F.bool_or(F.col("old") & F.col("day").isNull()).alias("stored"),
        F.min("day").alias("first_day"),
        F.collect_set(F.when(~F.col("old"), F.col("day"))).alias("days"),
    )
    seen = per_id.select("table_name", "stored", "first_day", F.explode("days").alias("day"))
    earlier = F.col("day") > F.col("first_day")
    seen.groupBy("table_name", "day").agg(
        F.count("*").alias("n_ids"),
        F.count_if("stored").alias("n_stored"),
        F.count_if(~F.col("stored") & earlier).alias("n_earlier"),
        F.count_if(~F.col("stored") & ~earlier).alias("n_new"),
    ).write.mode("overwrite").parquet(f"{record_dir}/latest")
    remember(arrived.groupBy("table_name", "id").agg(F.min("day").alias("day")), record, ids_per_slot)
    spark.read.parquet(f"{record_dir}/latest").write.mode("append").parquet(counts)
    return spark.read.parquet(counts)


def incoming_ids_seen_before(spark: SparkSession, data_dir: str, record_dir: str | None = None) -> DataFrame:
    """Per incoming table and day of arrival, how many ids are stored, came on an earlier day, or are new."""
    return count_new_days(spark, data_dir, record_dir or fresh_dir(spark, "incoming_ids_seen_before"))


INCOMING_IDS_SEEN_BEFORE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, day, COUNT(*) AS n_ids, COUNT(*) FILTER (WHERE stored) AS n_stored,
  COUNT(*) FILTER (WHERE NOT stored AND day > first_day) AS n_earlier, COUNT(*) FILTER (WHERE NOT stored AND day = first_day) AS n_new
FROM (SELECT *, MIN(day) OVER (PARTITION BY {key}) AS first_day, {key} IN (SELECT {key} FROM {shop}) AS stored
      FROM (SELECT DISTINCT {key}, received_at::DATE AS day FROM {name})) GROUP BY day"""
    for name, (shop, key) in ARRIVALS.items()
)
