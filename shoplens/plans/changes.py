"""Change jobs: appends, updates, and validated application of the change
batches that arrive after the export.

Incoming order *sends* are the rows of ``incoming_orders``,
``incoming_order_items`` and ``stock_adjustments`` that share ``batch_id`` and
``received_at``; a replayed batch is a second send with a later
``received_at``.  In the incoming tables NULL means 'omitted', so the shop's
declared defaults fill it.  Customer sign-ups arrive in batches of
``customer_signups`` rows sharing ``batch_id``.

The all-or-nothing jobs decide every send (or batch) in order with
:func:`shoplens.operators.changes.decide_in_order`, then write complete new
tables next to the outcome report, and finally a commit marker.  A rerun
over the same folder finds the marker (or the stored decision rounds) and
neither applies a send twice nor skips one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.pricing import as_date
from shoplens.functions.text import with_fold_key
from shoplens.operators import changes as X
from shoplens.operators.relational import only_listed
from shoplens.sources import schemas as S
from shoplens.sources.tables import fresh_dir, input_fingerprint, is_complete, literal_rows, read_table, run_dir

AS_OF = dt.date(2026, 4, 1)
SEND = ["batch_id", "received_at"]


# ------------------------------------------------------------ defaults and plain changes


def incoming_orders_filled(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Incoming order rows with omitted status and date filled."""
    orders = read_table(spark, data_dir, "incoming_orders")
    orders = X.fill_omitted(orders, {"status": S.DEFAULTS["shop_orders"]["status"]})
    return X.fill_omitted(orders, {"order_date": as_date(as_of)})


def incoming_lines_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming order lines with omitted discount filled."""
    lines = read_table(spark, data_dir, "incoming_order_items")
    return X.fill_omitted(lines, {"discount_pct": S.DEFAULTS["shop_order_items"]["discount_pct"]})


def incoming_order_defaults(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every incoming line with its send's order fields, defaults filled.

    Lines whose send has no order row keep NULL order fields.  Nothing is
    validated or dropped.
    """
    orders = incoming_orders_filled(spark, data_dir, as_of).select(*SEND, "order_id", "status", "order_date")
    lines = incoming_lines_filled(spark, data_dir).select(*SEND, "item_id", "discount_pct")
    joined = lines.join(orders, SEND, "left")
    return joined.select(*SEND, "order_id", "status", "order_date", "item_id", "discount_pct")


INCOMING_ORDER_DEFAULTS_SQL = """
SELECT l.batch_id, l.received_at, o.order_id, o.status, o.order_date, l.item_id,
       CAST(COALESCE(l.discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct
FROM incoming_order_items l LEFT JOIN (
  SELECT batch_id, received_at, order_id, COALESCE(status, 'Pending') AS status,
         COALESCE(order_date, DATE '2026-04-01') AS order_date FROM incoming_orders) o
ON l.batch_id = o.batch_id AND l.received_at = o.received_at
"""


def orders_append_rows(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Stored orders plus every incoming order row (defaults filled), without
    checks or de-duplication; written as a new orders table and read back."""
    out_dir = out_dir or fresh_dir(spark, "orders_append_rows")
    appended = X.append_rows(read_table(spark, data_dir, "shop_orders"), incoming_orders_filled(spark, data_dir, as_of))
    appended.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


ORDERS_APPEND_ROWS_SQL = """
SELECT * FROM shop_orders
UNION ALL
SELECT order_id, customer_id, COALESCE(order_date, DATE '2026-04-01'), COALESCE(status, 'Pending'), total_amount
FROM incoming_orders
"""


def stock_decrement_update(
    spark: SparkSession,
    data_dir: str,
    product_ids: Sequence[int] = (200006, 200008),
    change: int = -1,
    out_dir: str | None = None,
) -> DataFrame:
    """``UPDATE products SET stock_qty = stock_qty + change WHERE product_id IN
    (...)`` without checks, written as a new products table and read back."""
    out_dir = out_dir or fresh_dir(spark, "stock_decrement_update")
    products = read_table(spark, data_dir, "shop_products")
    updated = X.update_where(
        products, F.col("product_id").isin(list(product_ids)), {"stock_qty": F.col("stock_qty") + F.lit(change)}
    )
    updated.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


STOCK_DECREMENT_UPDATE_SQL = """
SELECT product_id, product_name, category, brand, unit_price,
       CASE WHEN product_id IN (200006, 200008) THEN stock_qty - 1 ELSE stock_qty END AS stock_qty
FROM shop_products
"""

# ------------------------------------------------------------ rules of an order send


def _stored_among(stored: DataFrame, key: str, sent: DataFrame) -> DataFrame:
    """Distinct values of ``stored.key`` that also occur in ``sent.key``; most others are left out before the shuffle."""
    wanted = sent.select(key).where(F.col(key).isNotNull()).distinct()
    return only_listed(stored.select(key), key, wanted, key).join(wanted, key).distinct()


class OrderSends:
    """Incoming sends with the stored keys they are checked against.

    ``orders_in`` (defaults filled), ``lines_in`` (defaults filled) and
    ``adjustments`` are the sends; ``customers``, ``orders``, ``items`` and
    ``products`` are the stored tables.  ``stock_delta`` (product_id, delta)
    adds changes already applied on top of the stored stock.
    """

    def __init__(
        self,
        orders_in: DataFrame,
        lines_in: DataFrame,
        adjustments: DataFrame,
        customers: DataFrame,
        orders: DataFrame,
        items: DataFrame,
        products: DataFrame,
        stock_delta: DataFrame | None = None,
    ):
        self.orders = orders_in
        self.lines = lines_in
        self.adjustments = adjustments
        self.keys = (
            self.orders.select(*SEND)
            .unionByName(self.lines.select(*SEND))
            .unionByName(self.adjustments.select(*SEND))
            .distinct()
        )
        self.send_orders = self.keys.join(self.orders, SEND, "left")
        # Stored keys are narrowed to those the sends mention before any
        # shuffle, so the large stored tables are scanned and filtered.
        self.stored_customers = _stored_among(customers, "customer_id", self.orders)
        self.stored_orders = _stored_among(orders, "order_id", self.orders)
        self.stored_items = _stored_among(items, "item_id", self.lines)
        sent_products = self.lines.select("product_id").unionByName(self.adjustments.select("product_id"))
        touched = products.join(sent_products.distinct(), "product_id", "left_semi")
        self.stored_products = touched.select("product_id").distinct()
        stock_values = touched.select("product_id", "stock_qty").distinct()
        stock = stock_values.groupBy("product_id").agg(
            (F.count(F.lit(1)) > 1).alias("disagree"), F.max("stock_qty").cast("bigint").alias("stock")
        )
        if stock_delta is not None:
            stock = stock.join(stock_delta, "product_id", "left").select(
                "product_id", "disagree", (F.col("stock") + F.coalesce(F.col("delta"), F.lit(0))).alias("stock")
            )
        self.stock = stock

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, as_of=AS_OF) -> OrderSends:
        return cls(
            incoming_orders_filled(spark, data_dir, as_of),
            incoming_lines_filled(spark, data_dir),
            read_table(spark, data_dir, "stock_adjustments"),
            read_table(spark, data_dir, "shop_customers"),
            read_table(spark, data_dir, "shop_orders"),
            read_table(spark, data_dir, "shop_order_items"),
            read_table(spark, data_dir, "shop_products"),
        )

    def order_failures(self, with_stored_order_key: bool = True) -> DataFrame:
        """(send, rule) for failed order-level rules."""
        flagged = self.send_orders.join(
            self.stored_customers.withColumn("_known_customer", F.lit(True)), "customer_id", "left"
        ).join(self.stored_orders.withColumn("_stored_order", F.lit(True)), "order_id", "left")
        checks = {
            "order_key": F.coalesce(F.col("_stored_order"), F.lit(False)),
            "customer": F.col("_known_customer").isNull(),
            "status": ~F.coalesce(F.col("status").isin(S.ORDER_STATUSES), F.lit(False)),
            "total": ~F.coalesce(F.col("total_amount") >= 0, F.lit(False)),
        }
        if not with_stored_order_key:
            checks.pop("order_key")
        rules = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda x: x.isNotNull())
        return flagged.select(*SEND, F.explode(rules).alias("rule"))

    def line_failures(self) -> DataFrame:
        """(send, rule) for failed line rules (item key against stored items
        and within the send)."""
        send_order = self.send_orders.select(*SEND, F.col("order_id").alias("_send_order"))
        repeats = self.lines.groupBy(*SEND, "item_id").agg(F.count(F.lit(1)).alias("_repeats"))
        flagged = (
            self.lines.join(send_order, SEND, "left")
            .join(self.stored_items.withColumn("_stored_item", F.lit(True)), "item_id", "left")
            .join(self.stored_products.withColumn("_known_product", F.lit(True)), "product_id", "left")
            .join(repeats, [*SEND, "item_id"], "left")
        )
        d = F.col("discount_pct")
        checks = {
            "item_key": F.coalesce(F.col("_stored_item"), F.lit(False)) | (F.col("_repeats") > 1),
            "line_order": ~F.coalesce(F.col("order_id") == F.col("_send_order"), F.lit(False)),
            "product": F.col("_known_product").isNull(),
            "quantity": ~F.coalesce(F.col("quantity") > 0, F.lit(False)),
            "price": ~F.coalesce(F.col("unit_price") > 0, F.lit(False)),
            "discount": ~F.coalesce(d.between(0, 100), F.lit(False)),
        }
        rules = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda x: x.isNotNull())
        return flagged.select(*SEND, F.explode(rules).alias("rule"))

    def changes_per_product(self) -> DataFrame:
        """(send, product_id, change): a send's summed stock change per product."""
        return self.adjustments.groupBy(*SEND, "product_id").agg(F.sum("qty_change").cast("bigint").alias("change"))

    def stock_failures(self, against_stored: bool) -> DataFrame:
        """(send, 'stock') when a product's stored rows disagree on stock, or
        (``against_stored``) stored stock plus the send's change is below 0."""
        joined = self.changes_per_product().join(self.stock, "product_id", "left")
        bad = F.coalesce(F.col("disagree"), F.lit(False))
        if against_stored:
            bad = bad | F.coalesce(F.col("stock") + F.col("change") < 0, F.lit(False))
        return joined.where(bad).select(*SEND, F.lit("stock").alias("rule"))

    def n_lines(self) -> DataFrame:
        return self.lines.groupBy(*SEND).agg(F.count(F.lit(1)).alias("n_lines"))


def incoming_order_checks(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """For each send, checked alone against the stored tables: the sorted
    names of the rules it breaks (empty when it would apply)."""
    sends = OrderSends.from_folder(spark, data_dir, as_of)
    failures = (
        sends.order_failures()
        .unionByName(sends.line_failures())
        .unionByName(sends.stock_failures(against_stored=True))
    )
    per_send = failures.groupBy(*SEND).agg(F.array_sort(F.collect_set("rule")).alias("failed"))
    joined = sends.keys.join(per_send, SEND, "left")
    return joined.select(*SEND, F.coalesce(F.col("failed"), F.array().cast("array<string>")).alias("failed"))


_STATUS_LIST = ", ".join(f"'{s}'" for s in S.ORDER_STATUSES)

INCOMING_ORDER_CHECKS_SQL = f"""
WITH o AS (SELECT * REPLACE (COALESCE(status, 'Pending') AS status) FROM incoming_orders),
l AS (SELECT * REPLACE (COALESCE(discount_pct, 0) AS discount_pct) FROM incoming_order_items),
k AS (SELECT batch_id, received_at FROM o UNION SELECT batch_id, received_at FROM l
      UNION SELECT batch_id, received_at FROM stock_adjustments),
so AS (SELECT k.batch_id, k.received_at, o.order_id, o.customer_id, o.status, o.total_amount
       FROM k LEFT JOIN o ON k.batch_id = o.batch_id AND k.received_at = o.received_at),
st AS (SELECT product_id, COUNT(*) > 1 AS disagree, MAX(stock_qty) AS stock
       FROM (SELECT DISTINCT product_id, stock_qty FROM shop_products) GROUP BY product_id),
f AS (
  SELECT batch_id, received_at, 'order_key' AS rule FROM so
    WHERE order_id IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT batch_id, received_at, 'customer' FROM so
    WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT batch_id, received_at, 'status' FROM so WHERE NOT COALESCE(status IN ({_STATUS_LIST}), FALSE)
  UNION ALL SELECT batch_id, received_at, 'total' FROM so WHERE NOT COALESCE(total_amount >= 0, FALSE)
  UNION ALL SELECT l.batch_id, l.received_at, 'item_key' FROM l
    WHERE l.item_id IN (SELECT item_id FROM shop_order_items)
       OR (SELECT COUNT(*) FROM l l2 WHERE l2.batch_id = l.batch_id AND l2.received_at = l.received_at
           AND l2.item_id = l.item_id) > 1
  UNION ALL SELECT l.batch_id, l.received_at, 'line_order' FROM l LEFT JOIN so
    ON l.batch_id = so.batch_id AND l.received_at = so.received_at WHERE NOT COALESCE(l.order_id = so.order_id, FALSE)
  UNION ALL SELECT batch_id, received_at, 'product' FROM l
    WHERE product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
  UNION ALL SELECT batch_id, received_at, 'quantity' FROM l WHERE NOT COALESCE(quantity > 0, FALSE)
  UNION ALL SELECT batch_id, received_at, 'price' FROM l WHERE NOT COALESCE(unit_price > 0, FALSE)
  UNION ALL SELECT batch_id, received_at, 'discount' FROM l WHERE NOT COALESCE(discount_pct BETWEEN 0 AND 100, FALSE)
  UNION ALL SELECT a.batch_id, a.received_at, 'stock'
    FROM (SELECT batch_id, received_at, product_id, SUM(qty_change) AS c FROM stock_adjustments GROUP BY ALL) a
    JOIN st ON a.product_id = st.product_id WHERE st.disagree OR st.stock + a.c < 0)
SELECT k.batch_id, k.received_at,
       COALESCE((SELECT list_sort(list(DISTINCT rule)) FROM f
                 WHERE f.batch_id = k.batch_id AND f.received_at = k.received_at), []::VARCHAR[]) AS failed
FROM k
"""

# ------------------------------------------------------------ ordered application

SHOP_TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_items"]
SEND_TABLES = ["incoming_orders", "incoming_order_items", "stock_adjustments"]


def _committed(spark: SparkSession, out_dir: str) -> bool:
    return is_complete(spark, f"{out_dir}/_committed")


def _commit(spark: SparkSession, out_dir: str) -> None:
    literal_rows(spark, "committed boolean", [(True,)]).write.mode("overwrite").parquet(f"{out_dir}/_committed")


def decide_order_sends(
    spark: SparkSession, sends: OrderSends, work_dir: str, bucket_seconds: int = 3600
) -> DataFrame:
    """(send, seq, applied) for every send, in (received_at, batch_id) order.

    Running stock sums are split into ``bucket_seconds`` slots of arrival
    time; narrower slots spread a very busy product over more tasks.
    """
    static = (
        sends.order_failures(with_stored_order_key=True)
        .unionByName(sends.line_failures())
        .unionByName(sends.stock_failures(against_stored=False))
        .select(*SEND)
        .distinct()
        .withColumn("_failed", F.lit(True))
    )
    seq = F.struct("received_at", "batch_id")
    units = sends.keys.join(static, SEND, "left").select(
        *SEND, seq.alias("seq"), F.col("_failed").isNull().alias("ok")
    )
    order_claims = sends.send_orders.where(F.col("order_id").isNotNull()).select(*SEND, seq.alias("seq"), "order_id")
    item_claims = sends.lines.select(*SEND, seq.alias("seq"), "item_id")
    stock_changes = sends.changes_per_product().select(
        *SEND, seq.alias("seq"), X.time_bucket("received_at", bucket_seconds).alias("bucket"), "product_id", "change"
    )
    stock = sends.stock.where(~F.col("disagree") & F.col("stock").isNotNull()).select("product_id", "stock")
    return X.decide_in_order(
        spark, units, SEND, [(order_claims, "order_id"), (item_claims, "item_id")], stock_changes, stock, work_dir
    )


def apply_order_sends(
    spark: SparkSession, data_dir: str, out_dir: str, as_of=AS_OF
) -> DataFrame:
    """Apply the incoming sends in order, each wholly or not at all.

    Writes ``outcomes`` (batch_id, received_at, applied, n_lines) and new
    ``orders``, ``order_items`` and ``products`` tables under ``out_dir``,
    then a commit marker.  Returns the outcomes.
    """
    if not _committed(spark, out_dir):
        sends = OrderSends.from_folder(spark, data_dir, as_of)
        decided = decide_order_sends(spark, sends, f"{out_dir}/rounds")
        outcomes = decided.join(sends.n_lines(), SEND, "left").select(
            *SEND, "applied", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
        )
        outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
        applied = spark.read.parquet(f"{out_dir}/outcomes").where("applied").select(*SEND)

        new_orders = sends.send_orders.join(applied, SEND, "left_semi")
        X.append_rows(read_table(spark, data_dir, "shop_orders"), new_orders).write.mode("overwrite").parquet(
            f"{out_dir}/orders"
        )
        new_lines = sends.lines.join(applied, SEND, "left_semi")
        X.append_rows(read_table(spark, data_dir, "shop_order_items"), new_lines).write.mode("overwrite").parquet(
            f"{out_dir}/order_items"
        )
        delta = (
            sends.adjustments.join(applied, SEND, "left_semi")
            .groupBy("product_id")
            .agg(F.sum("qty_change").alias("_delta"))
        )
        products = read_table(spark, data_dir, "shop_products").join(delta, "product_id", "left")
        products = products.withColumn(
            "stock_qty", (F.col("stock_qty") + F.coalesce(F.col("_delta"), F.lit(0))).cast("int")
        ).select(*S.PRODUCTS.fieldNames())
        products.write.mode("overwrite").parquet(f"{out_dir}/products")
        _commit(spark, out_dir)
    return spark.read.parquet(f"{out_dir}/outcomes")


def order_change_batches_apply(
    spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Apply incoming order sends one by one in arrival order, each wholly or
    not at all, checking every shop rule and updating stock.

    The job folder is derived from the inputs and their files, so a rerun after
    a stop resumes (or returns the committed result) instead of applying twice,
    and a rerun after new sends arrived decides all of them anew.
    """
    out_dir = out_dir or run_dir(
        spark, "order_change_batches_apply", data_dir, as_date(as_of), input_fingerprint(spark, data_dir, SHOP_TABLES + SEND_TABLES)
    )
    return apply_order_sends(spark, data_dir, out_dir, as_of)


# ------------------------------------------------------------ customer sign-ups


def decide_signup_batches(spark: SparkSession, data_dir: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """(batch_id, seq, applied) per sign-up batch, plus the sign-up rows."""
    signups = read_table(spark, data_dir, "customer_signups")
    stored = read_table(spark, data_dir, "shop_customers")
    keyed = with_fold_key(signups, "email", "email_key")
    stored_ids = _stored_among(stored, "customer_id", signups).withColumn("_stored_id", F.lit(True))
    sent_keys = keyed.select("email_key").where(F.col("email_key").isNotNull()).distinct()
    stored_keys = (
        with_fold_key(stored.where(F.col("email").isNotNull()).select("email"), "email", "email_key")
        .select("email_key")
        .join(sent_keys, "email_key", "left_semi")
        .distinct()
        .withColumn("_stored_email", F.lit(True))
    )
    widths = S.WIDTHS["shop_customers"]
    id_rows = signups.groupBy("batch_id", "customer_id").agg(F.count(F.lit(1)).alias("_id_rows"))
    email_rows = keyed.where(F.col("email_key").isNotNull()).groupBy("batch_id", "email_key").agg(
        F.count(F.lit(1)).alias("_email_rows")
    )
    flagged = (
        keyed.join(stored_ids, "customer_id", "left")
        .join(stored_keys, "email_key", "left")
        .join(id_rows, ["batch_id", "customer_id"], "left")
        .join(email_rows, ["batch_id", "email_key"], "left")
    )
    bad = (
        F.coalesce(F.col("_stored_id"), F.lit(False))
        | F.coalesce(F.col("_id_rows") > 1, F.lit(False))
        | F.coalesce(F.col("_stored_email"), F.lit(False))
        | F.coalesce(F.col("_email_rows") > 1, F.lit(False))
    )
    for c in S.REQUIRED["shop_customers"]:
        bad = bad | F.col(c).isNull()
    for c, n in widths.items():
        bad = bad | F.coalesce(F.char_length(c) > n, F.lit(False))
    units = flagged.groupBy("batch_id").agg((~F.max(bad)).alias("ok")).withColumn("seq", F.col("batch_id"))
    id_claims = signups.select("batch_id", F.col("batch_id").alias("seq"), "customer_id")
    email_claims = keyed.where(F.col("email_key").isNotNull()).select(
        "batch_id", F.col("batch_id").alias("seq"), "email_key"
    )
    decided = X.decide_in_order(
        spark, units, ["batch_id"], [(id_claims, "customer_id"), (email_claims, "email_key")], None, None, work_dir
    )
    return decided, signups


def customer_signup_batches_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert sign-up batches in batch order into the customer table; a batch
    with any row breaking a key, email or value rule is rejected whole.

    Writes ``outcomes`` (batch_id, applied, n_rows) and the new ``customers``
    table, then a commit marker; returns the outcomes.
    """
    out_dir = out_dir or run_dir(
        spark, "customer_signup_batches_apply", data_dir, input_fingerprint(spark, data_dir, ["shop_customers", "customer_signups"])
    )
    if not _committed(spark, out_dir):
        decided, signups = decide_signup_batches(spark, data_dir, f"{out_dir}/rounds")
        n_rows = signups.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
        decided.join(n_rows, "batch_id", "left").select("batch_id", "applied", "n_rows").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/outcomes")
        applied = spark.read.parquet(f"{out_dir}/outcomes").where("applied").select("batch_id")
        rows = X.fill_omitted(signups.join(applied, "batch_id", "left_semi"), S.DEFAULTS["shop_customers"])
        X.append_rows(read_table(spark, data_dir, "shop_customers"), rows).write.mode("overwrite").parquet(
            f"{out_dir}/customers"
        )
        _commit(spark, out_dir)
    return spark.read.parquet(f"{out_dir}/outcomes")
