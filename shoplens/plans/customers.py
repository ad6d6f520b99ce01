"""How customers behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.reports import CUSTOMER_ORDER_SUMMARY_SQL, customer_order_summary
from shoplens.sources.tables import fresh_dir, read_table


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers by month of their first order and months since; ``orders`` has (customer_id, order_date).

    Each customer is reduced to the months in which it ordered, before the shuffle, so one that
    places a large part of all orders is no single task's work.
    """
    month = F.trunc("order_date", "month")
    months = orders.where("customer_id is not null and order_date is not null").groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count("*").alias("n_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_customers") / F.col("cohort_size"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return cohort_retention(read_table(spark, data_dir, "shop_orders"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT *, MIN(m) OVER (PARTITION BY customer_id) AS cohort_month FROM a),
n AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, COUNT(*) AS n_customers
      FROM c GROUP BY ALL)
SELECT n.*, z.n_customers AS cohort_size, n.n_customers / z.n_customers AS retention
FROM n JOIN n z ON n.cohort_month = z.cohort_month AND z.months_since = 0
"""


def count_below(df: DataFrame, column: str, name: str, work_dir: str) -> DataFrame:
    """Add ``name``, the rows of ``df`` with a smaller value of ``column`` (NULL is the smallest), and ``name``_of, all rows.

    Equal values are counted once and stored in ranges in ``work_dir``.  A running count inside
    each range is added to the total of the ranges before it, of which there is one
    row each; no task ever holds all values.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("_n")).repartitionByRange(F.asc_nulls_first(column))
    counts.withColumn("_range", F.spark_partition_id()).write.parquet(work_dir)
    ranged = df.sparkSession.read.parquet(work_dir)
    before, totals = Window.rowsBetween(Window.unboundedPreceding, -1), ranged.groupBy("_range").agg(F.sum("_n").alias("_n"))
    ranges = totals.select(
        "_range", F.coalesce(F.sum("_n").over(before.orderBy("_range")), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias(f"{name}_of")
    )
    own = F.coalesce(F.sum("_n").over(before.partitionBy("_range").orderBy(F.asc_nulls_first(column))), F.lit(0))
    below = ranged.withColumn("_own", own).join(ranges, "_range")
    below = below.select(F.col(column).alias("_value"), (F.col("_before") + F.col("_own")).alias(name), f"{name}_of")
    return df.join(below, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def customer_value_segments(spark: SparkSession, data_dir: str, parts: int = 5) -> DataFrame:
    """Score each ordering customer from 1 to ``parts`` on how recently, how often and for how much they order.

    A score is 1 and the whole part of ``parts`` times the share of customers with a smaller value,
    so equal values always score alike.
    """
    found = customer_order_summary(spark, data_dir).where("n_orders > 0").select("customer_id", "last_order_date", "n_orders", "total_spent")
    folder = fresh_dir(spark, "customer_value_segments")
    scores = {"recency_score": "last_order_date", "frequency_score": "n_orders", "value_score": "total_spent"}
    for score, column in scores.items():
        found = count_below(found, column, score, f"{folder}/{column}")
    exact = [F.expr(f"int(1 + {parts} * {s} div {s}_of)").alias(s) for s in scores]
    return found.select("customer_id", "last_order_date", "n_orders", "total_spent", *exact)


_SCORE = "CAST(1 + 5 * (RANK() OVER (ORDER BY {} NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER)"
CUSTOMER_VALUE_SEGMENTS_SQL = f"""
SELECT customer_id, last_order_date, n_orders, total_spent, {_SCORE.format("last_order_date")} AS recency_score,
       {_SCORE.format("n_orders")} AS frequency_score, {_SCORE.format("total_spent")} AS value_score
FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) WHERE n_orders > 0
"""
