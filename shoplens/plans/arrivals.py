"""Reports on how incoming sends arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import fresh_dir, read_table


def least_after(df: DataFrame, order: str, value: str, name: str, work_dir: str) -> DataFrame:
    """Add ``name``: the least ``value`` of all rows with a higher ``order``, a column without repeats.

    The rows are dealt into ranges of ``order`` and stored in ``work_dir``.  A running minimum inside each
    range is combined with the least value of the ranges after it, of which
    there is one row each; no task ever holds the whole table.
    """
    df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).write.parquet(work_dir)
    ranged = df.sparkSession.read.parquet(work_dir)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    least = ranged.groupBy("_range").agg(F.min(value).alias("_least"))
    later = least.select("_range", F.min("_least").over(before.orderBy(F.desc("_range"))).alias("_later"))
    own = F.min(value).over(before.partitionBy("_range").orderBy(F.desc(order)))
    return ranged.withColumn("_own", own).join(later, "_range").select(*df.columns, F.least("_own", "_later").alias(name))


def late_sends(sends: DataFrame, work_dir: str) -> DataFrame:
    """Sends and late sends per day of arrival; ``sends`` has (batch_id, received_at).

    A send is late when one with a higher batch id came before it; its delay runs from the
    first of these.  ``n_late_resent`` counts late sends whose batch had been sent before.
    """
    first = sends.groupBy("batch_id").agg(F.min("received_at").alias("first"))
    known = least_after(first, "batch_id", "first", "overtaken_at", work_dir)
    at = F.col("received_at")
    # an interval has no time zone, so no change of the clocks can shift the delay
    delay = F.when(at > F.col("overtaken_at"), (at - F.col("overtaken_at")).cast("interval second").cast("decimal(18,6)"))
    timed = sends.join(known, "batch_id").select(F.to_date(at).alias("day"), delay.alias("delay"), (at > F.col("first")).alias("resent"))
    return timed.groupBy("day").agg(
        F.count("*").alias("n_sends"),
        F.count("delay").alias("n_late"),
        F.count_if(F.col("delay").isNotNull() & F.col("resent")).alias("n_late_resent"),
        (F.sum("delay").cast("double") / F.nullif(F.count("delay"), F.lit(0))).alias("mean_delay_seconds"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
    )


def late_send_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival, the order sends that came after sends with higher batch ids, and how late they were."""
    sends = read_table(spark, data_dir, "incoming_orders").select("batch_id", "received_at")
    return late_sends(sends, fresh_dir(spark, "late_send_report"))


LATE_SEND_REPORT_SQL = """
WITH s AS (
  SELECT received_at, MIN(received_at) OVER (PARTITION BY batch_id) AS first,
         MIN(received_at) OVER (ORDER BY batch_id DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken_at
  FROM incoming_orders),
d AS (SELECT *, CASE WHEN received_at > overtaken_at
                THEN (epoch_us(received_at) - epoch_us(overtaken_at)) / 1000000 END AS delay FROM s)
SELECT CAST(received_at AS DATE) AS day, COUNT(*) AS n_sends, COUNT(delay) AS n_late,
       COUNT(*) FILTER (delay IS NOT NULL AND received_at > first) AS n_late_resent,
       AVG(delay) AS mean_delay_seconds, MAX(delay) AS max_delay_seconds
FROM d GROUP BY day
"""
