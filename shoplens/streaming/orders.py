"""Continuous, all-or-nothing application of incoming order sends.

A send has three parts: an order header, lines and stock changes, which share
batch_id and received_at.  Each part arrives whole, in one file, but the parts may
arrive at different times.  All three tables are read as streams; a header
is held until its send has lines and stock changes too.  The sends that a
micro-batch completes are decided in (received_at, batch_id) order against the
stored tables plus everything applied by earlier micro-batches, with the
same rules and engine as the batch job.  :func:`waiting_sends` lists what is held.

Per micro-batch ``epoch``, the job writes the new headers, the outcomes and the applied
changes (new orders, new lines, per-product stock deltas) to
``<folder>/<table>/epoch=<epoch>``, overwriting that epoch only.  A replayed
micro-batch therefore rewrites the same rows, earlier epochs are never
touched, and a restart from the checkpoint applies no send twice and skips
none.  The current shop tables are the stored tables plus all epochs
(:func:`current_tables`).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.functions.pricing import as_date
from shoplens.operators import changes as X
from shoplens.operators.quality import union_all
from shoplens.plans.changes import (
    AS_OF,
    SEND,
    SEND_TABLES,
    OrderSends,
    decide_order_sends,
    incoming_lines_filled,
)
from shoplens.sources import schemas as S
from shoplens.sources.tables import literal_rows, read_table, stream_dir, stream_table
from shoplens.streaming.keyed import start_stream


def _epochs_before(spark: SparkSession, path: str, epoch: int, schema: str) -> DataFrame:
    try:
        df = spark.read.parquet(path)
        _ = df.schema
    except AnalysisException:
        return literal_rows(spark, schema, [])
    return df.where(F.col("epoch") < epoch).drop("epoch")


_ORDERS_DDL = "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(12,2)"
_ITEMS_DDL = (
    "item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
    "discount_pct decimal(5,2)"
)


_HEADERS_DDL = f"{_ORDERS_DDL}, batch_id bigint, received_at timestamp_ntz"
_OUTCOMES_DDL = "batch_id bigint, received_at timestamp_ntz, applied boolean, n_lines bigint"


def waiting_sends(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Sends of which a part has arrived but that are not decided, with the parts they have.

    Returns (batch_id, received_at, has_order, n_lines, n_changes).
    """
    parts = {"orders": "incoming_orders", "lines": "incoming_order_items", "changes": "stock_adjustments"}
    rows = [read_table(spark, data_dir, table).select(*SEND, F.lit(part).alias("part")) for part, table in parts.items()]
    counts = union_all(rows).groupBy(*SEND).agg(
        (F.count_if(F.col("part") == "orders") > 0).alias("has_order"),
        F.count_if(F.col("part") == "lines").alias("n_lines"),
        F.count_if(F.col("part") == "changes").alias("n_changes"),
    )
    return counts.join(_epochs_before(spark, f"{out_dir}/outcomes", 1 << 62, _OUTCOMES_DDL), SEND, "left_anti")


def current_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Stored tables plus every change applied by the stream so far."""
    big = 1 << 62
    orders = X.append_rows(
        read_table(spark, data_dir, "shop_orders"), _epochs_before(spark, f"{out_dir}/orders", big, _ORDERS_DDL)
    )
    items = X.append_rows(
        read_table(spark, data_dir, "shop_order_items"), _epochs_before(spark, f"{out_dir}/order_items", big, _ITEMS_DDL)
    )
    delta = _epochs_before(spark, f"{out_dir}/stock_delta", big, "product_id bigint, delta bigint")
    delta = delta.groupBy("product_id").agg(F.sum("delta").alias("delta"))
    products = read_table(spark, data_dir, "shop_products").join(delta, "product_id", "left")
    products = products.withColumn(
        "stock_qty", (F.col("stock_qty") + F.coalesce(F.col("delta"), F.lit(0))).cast("int")
    ).select(*S.PRODUCTS.fieldNames())
    return {"orders": orders, "order_items": items, "products": products}


def order_change_stream_apply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of=AS_OF,
    trigger_every: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply incoming order sends continuously as they arrive, each wholly or
    not at all; returns every decided send with its micro-batch epoch.

    A send is decided once its header, lines and stock changes have all arrived.

    Without ``trigger_every`` the stream processes what has arrived and
    stops; with it (for example ``"1 minute"``) it keeps running on that
    trigger, and the outcomes so far are returned once the sends present at
    start are decided.
    """
    base = out_dir or stream_dir(spark, "order_change_stream_apply", data_dir, SEND_TABLES, as_date(as_of))
    as_of_date = as_date(as_of)

    def apply_epoch(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        # Read the other tables per micro-batch: a read lists its files when
        # it is created, and lines of new sends may arrive in new files.
        lines_all = incoming_lines_filled(session, data_dir)
        adjustments_all = read_table(session, data_dir, "stock_adjustments")
        customers = read_table(session, data_dir, "shop_customers")
        stored_orders = read_table(session, data_dir, "shop_orders")
        stored_items = read_table(session, data_dir, "shop_order_items")
        products = read_table(session, data_dir, "shop_products")
        batch.where("is_order").drop("is_order").write.mode("overwrite").parquet(f"{base}/headers/epoch={epoch}")
        held = _epochs_before(session, f"{base}/headers", epoch + 1, _HEADERS_DDL)
        held = held.join(_epochs_before(session, f"{base}/outcomes", epoch, _OUTCOMES_DDL), SEND, "left_anti")
        whole = held.join(lines_all, SEND, "left_semi").join(adjustments_all, SEND, "left_semi")
        whole.write.mode("overwrite").parquet(f"{base}/whole/epoch={epoch}")
        whole = session.read.schema(whole.schema).parquet(f"{base}/whole/epoch={epoch}")
        headers = X.fill_omitted(whole, {"status": S.DEFAULTS["shop_orders"]["status"], "order_date": as_of_date})
        keys = headers.select(*SEND).distinct()
        lines = lines_all.join(keys, SEND, "left_semi")
        adjustments = adjustments_all.join(keys, SEND, "left_semi")
        prior_delta = _epochs_before(session, f"{base}/stock_delta", epoch, "product_id bigint, delta bigint")
        sends = OrderSends(
            headers,
            lines,
            adjustments,
            customers,
            X.append_rows(stored_orders, _epochs_before(session, f"{base}/orders", epoch, _ORDERS_DDL)),
            X.append_rows(stored_items, _epochs_before(session, f"{base}/order_items", epoch, _ITEMS_DDL)),
            products,
            prior_delta.groupBy("product_id").agg(F.sum("delta").alias("delta")),
        )
        decided = decide_order_sends(session, sends, f"{base}/rounds/epoch={epoch}")
        outcomes = decided.join(sends.n_lines(), SEND, "left").select(
            *SEND, "applied", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
        )
        outcomes.write.mode("overwrite").parquet(f"{base}/outcomes/epoch={epoch}")
        applied = session.read.parquet(f"{base}/outcomes/epoch={epoch}").where("applied").select(*SEND)
        sends.send_orders.join(applied, SEND, "left_semi").select(*S.ORDERS.fieldNames()).write.mode(
            "overwrite"
        ).parquet(f"{base}/orders/epoch={epoch}")
        lines.join(applied, SEND, "left_semi").select(*S.ORDER_ITEMS.fieldNames()).write.mode("overwrite").parquet(
            f"{base}/order_items/epoch={epoch}"
        )
        adjustments.join(applied, SEND, "left_semi").groupBy("product_id").agg(
            F.sum("qty_change").cast("bigint").alias("delta")
        ).write.mode("overwrite").parquet(f"{base}/stock_delta/epoch={epoch}")

    # lines and stock changes only tell that there is something new to look at
    arrivals = stream_table(spark, data_dir, "incoming_orders", max_files_per_trigger).withColumn("is_order", F.lit(True))
    for table in ("incoming_order_items", "stock_adjustments"):
        part = stream_table(spark, data_dir, table, max_files_per_trigger).select(*SEND, F.lit(False).alias("is_order"))
        arrivals = arrivals.unionByName(part, allowMissingColumns=True)
    writer = (
        arrivals.writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .queryName("shoplens_" + re.sub(r"[^0-9A-Za-z]+", "_", base)[-80:])
        .foreachBatch(apply_epoch)
    )
    start_stream(writer, trigger_every)
    try:
        outcomes = spark.read.parquet(f"{base}/outcomes")
        _ = outcomes.schema
    except AnalysisException:
        return literal_rows(
            spark, "batch_id bigint, received_at timestamp_ntz, applied boolean, n_lines bigint, epoch int", []
        )
    return outcomes.select(*SEND, "applied", "n_lines", "epoch")
