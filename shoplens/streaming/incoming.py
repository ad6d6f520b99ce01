"""Streaming jobs over the incoming change tables.

Each job reads its table as a stream, keeps a keyed aggregate exactly once
(:mod:`shoplens.streaming.keyed`), and returns the current result.  By
default a job processes what has arrived and stops; with ``trigger_every``
its stream keeps running (named ``shoplens_...`` in ``spark.streams``).  The job
folder (checkpoint and sink) is derived from the inputs, so running a job
again continues from where it stopped and counts no row twice; after a file
that was already read has been replaced, it counts all files anew.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import with_fold_key
from shoplens.sources.tables import read_table, stream_dir, stream_table
from shoplens.streaming.keyed import latest_per_key, run_keyed_aggregate


def _name(sink: str) -> str:
    """Query name of a job's stream, unique per job folder."""
    return "shoplens_" + re.sub(r"[^0-9A-Za-z]+", "_", sink)[-80:]


def _folders(spark: SparkSession, job: str, data_dir: str, table: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or stream_dir(spark, job, data_dir, [table])
    return f"{base}/sink", f"{base}/checkpoint"


def incoming_orders_per_day_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger_every: str | None = None
) -> DataFrame:
    """Sends, distinct batches and exact amount per day of arrival.

    The stream keeps one group per (day, batch_id); distinct batches per day
    are then the number of such groups, which a streaming aggregate could
    not count directly.
    """
    sink, checkpoint = _folders(spark, "incoming_orders_per_day_stream", data_dir, "incoming_orders", out_dir)
    orders = stream_table(spark, data_dir, "incoming_orders")
    run_keyed_aggregate(
        orders,
        [F.to_date("received_at").alias("day"), F.col("batch_id")],
        [F.count(F.lit(1)).alias("n_sends"), F.sum("total_amount").alias("amount")],
        sink,
        checkpoint,
        trigger_every,
        _name(sink),
    )
    per_batch = latest_per_key(spark, sink, ["day", "batch_id"])
    return per_batch.groupBy("day").agg(
        F.sum("n_sends").cast("bigint").alias("n_sends"),
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("amount").cast("decimal(22,2)").alias("amount"),
    )


INCOMING_ORDERS_PER_DAY_STREAM_SQL = """
SELECT CAST(received_at AS DATE) AS day, COUNT(*) AS n_sends, COUNT(DISTINCT batch_id) AS n_batches,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS amount
FROM incoming_orders GROUP BY 1
"""


def incoming_status_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger_every: str | None = None
) -> DataFrame:
    """Running sends, exact amount and latest arrival per status, omitted
    status counted as Pending."""
    sink, checkpoint = _folders(spark, "incoming_status_counts_stream", data_dir, "incoming_orders", out_dir)
    orders = stream_table(spark, data_dir, "incoming_orders")
    run_keyed_aggregate(
        orders,
        [F.coalesce(F.col("status"), F.lit("Pending")).alias("status")],
        [
            F.count(F.lit(1)).alias("n_sends"),
            F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
            F.max("received_at").alias("last_received_at"),
        ],
        sink,
        checkpoint,
        trigger_every,
        _name(sink),
    )
    return latest_per_key(spark, sink, ["status"])


INCOMING_STATUS_COUNTS_STREAM_SQL = """
SELECT COALESCE(status, 'Pending') AS status, COUNT(*) AS n_sends,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_amount, MAX(received_at) AS last_received_at
FROM incoming_orders GROUP BY 1
"""


def product_stock_running_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger_every: str | None = None
) -> DataFrame:
    """Each product's stock kept current as stock changes stream in.

    The stream sums changes per product; the stored stock is joined when the
    result is read.  stock_after is NULL for unknown products, NULL stock, or
    stored rows that disagree on stock.  No rule is checked.
    """
    sink, checkpoint = _folders(spark, "product_stock_running_balance", data_dir, "stock_adjustments", out_dir)
    changes = stream_table(spark, data_dir, "stock_adjustments")
    run_keyed_aggregate(
        changes,
        [F.col("product_id")],
        [F.count(F.lit(1)).alias("n_changes"), F.sum("qty_change").cast("bigint").alias("net_change")],
        sink,
        checkpoint,
        trigger_every,
        _name(sink),
    )
    balance = latest_per_key(spark, sink, ["product_id"])
    stock = (
        read_table(spark, data_dir, "shop_products")
        .select("product_id", "stock_qty")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_versions"), F.max("stock_qty").alias("_stock"))
    )
    joined = balance.join(stock, "product_id", "left")
    after = F.when(F.col("_versions") == 1, F.col("_stock").cast("bigint") + F.col("net_change"))
    return joined.select("product_id", "n_changes", "net_change", after.alias("stock_after"))


PRODUCT_STOCK_RUNNING_BALANCE_SQL = """
WITH a AS (SELECT product_id, COUNT(*) AS n_changes, CAST(SUM(qty_change) AS BIGINT) AS net_change
           FROM stock_adjustments GROUP BY product_id),
s AS (SELECT product_id, COUNT(*) AS v, MAX(stock_qty) AS stock
      FROM (SELECT DISTINCT product_id, stock_qty FROM shop_products) GROUP BY product_id)
SELECT a.product_id, a.n_changes, a.net_change,
       CASE WHEN s.v = 1 THEN CAST(s.stock AS BIGINT) + a.net_change END AS stock_after
FROM a LEFT JOIN s ON a.product_id = s.product_id
"""


def signup_email_first_seen_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger_every: str | None = None
) -> DataFrame:
    """Streamed sign-ups de-duplicated by email (case and accents ignored,
    spaces count), keeping the earliest arrival; NULL emails are dropped.

    The kept row is the minimum of (received_at, customer_id, email), which
    the streaming state keeps per folded email.
    """
    sink, checkpoint = _folders(spark, "signup_email_first_seen_stream", data_dir, "customer_signups", out_dir)
    signups = stream_table(spark, data_dir, "customer_signups").where(F.col("email").isNotNull())
    keyed = with_fold_key(signups.select("email", "customer_id", "received_at"), "email", "email_key")
    run_keyed_aggregate(
        keyed,
        [F.col("email_key")],
        [
            F.min(F.struct("received_at", "customer_id", "email")).alias("first"),
            F.count(F.lit(1)).alias("n_rows"),
        ],
        sink,
        checkpoint,
        trigger_every,
        _name(sink),
    )
    latest = latest_per_key(spark, sink, ["email_key"])
    return latest.select(
        F.col("first.email").alias("email"),
        F.col("first.customer_id").alias("customer_id"),
        F.col("first.received_at").alias("received_at"),
        "n_rows",
    )
