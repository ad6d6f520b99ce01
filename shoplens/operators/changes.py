"""Validated changes: defaults, updates, appends, and all-or-nothing
application of ordered change batches.

Batches apply in a fixed order and each one is checked against the stored
tables *plus every earlier batch that applied*.  That makes the outcome of a
batch depend on the outcomes before it, but only through shared keys (an
order id, an item id, a customer id, an email) and through running stock
levels.  :func:`decide_in_order` resolves this exactly without processing the
batches one at a time:

* Every batch starts OPEN (or FAILED when a rule that depends only on the
  stored tables fails).
* In each round, a batch is decided when its ruling is the same whatever the
  earlier OPEN batches turn out to be: a key is surely taken when an earlier
  APPLIED batch claims it, surely free when no earlier non-FAILED batch
  does; a stock level is bounded below by counting every earlier OPEN
  decrease and above by counting every earlier OPEN increase.
* The earliest OPEN batch always gets decided (nothing before it is open),
  so the rounds terminate; in practice almost all batches are decided in
  the first round, because few of them share keys or a tight stock level.

Each round is a handful of joins and aggregations keyed by the claimed key
or product, combined map-side; running stock sums are two-level (per time
bucket, then across buckets), so a product that is on a third of all lines
is still spread over many tasks.  Round states are written to the job's
folder, which cuts the lineage and lets a restarted job resume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import with_fold_key
from shoplens.operators import quality as Q
from shoplens.sources import schemas as S
from shoplens.sources.tables import is_complete

OPEN, APPLIED, FAILED = 0, 1, 2
FAIL, WAIT, PASS = 0, 1, 2


# ------------------------------------------------------------ simple changes


def fill_omitted(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Where NULL means 'not sent', replace NULL by the declared default."""
    out = df
    for column, value in defaults.items():
        out = out.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))
    return out


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET col = expr WHERE condition`` as a new DataFrame.

    Rows where ``condition`` is not TRUE keep their values; column types are
    kept.
    """
    return df.withColumns(
        {
            c: F.when(condition, expr.cast(df.schema[c].dataType)).otherwise(F.col(c))
            for c, expr in assignments.items()
        }
    )


def append_rows(base: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO base SELECT ...`` with columns matched by name."""
    return base.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in base.schema.fields]))


# ------------------------------------------------------------ running sums


def time_bucket(ts: str | Column, width_seconds: int = 3600) -> Column:
    """Index of the ``width_seconds`` slot of a timestamp without time zone.

    Computed from the calendar date and clock fields, so it is monotone in
    the timestamp (no time-zone shift can reorder two values).
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.floor(seconds / F.lit(width_seconds)).cast("bigint")


def hour_bucket(ts: str | Column) -> Column:
    """Hours since 1970-01-01 of a timestamp without time zone (monotone)."""
    return time_bucket(ts, 3600)


def prior_sums(
    df: DataFrame, key: str, bucket: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add ``prior_<v>``: the sum of ``v`` over rows with the same ``key``
    that come strictly earlier in (``bucket``, ``order``).

    Two levels: a running sum inside each (key, bucket), plus the totals of
    the key's earlier buckets.  No window ever holds all rows of one key.
    """
    totals = df.groupBy(key, bucket).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    across = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, bucket, *[F.coalesce(F.sum(f"_t_{v}").over(across), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    within = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_w_{v}") for v in values])
    joined = inner.join(offsets, [key, bucket], "inner")
    return joined.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.col(f"_w_{v}")).alias(f"prior_{v}") for v in values]
    )


# ------------------------------------------------------------ ordered decisions


def key_rulings(claims: DataFrame, states: DataFrame, unit: Sequence[str], key: str | Sequence[str]) -> DataFrame:
    """Ruling per OPEN unit on 'the key it claims is not taken earlier'.

    ``claims`` has (unit..., seq, key); ``states`` (unit..., state).  Per key,
    the earliest APPLIED and the earliest non-FAILED claim decide: an earlier
    APPLIED claim fails the unit, no earlier non-FAILED claim passes it,
    anything else waits.
    """
    key = [key] if isinstance(key, str) else list(key)
    live = claims.join(states, list(unit), "inner").where(F.col("state") != FAILED)
    per_key = live.groupBy(*key).agg(
        F.min(F.when(F.col("state") == APPLIED, F.col("seq"))).alias("_first_applied"),
        F.min("seq").alias("_first_live"),
    )
    open_claims = live.where(F.col("state") == OPEN).join(per_key, key, "inner")
    ruling = (
        F.when(F.col("_first_applied") < F.col("seq"), F.lit(FAIL))
        .when(F.col("_first_live") >= F.col("seq"), F.lit(PASS))
        .otherwise(F.lit(WAIT))
    )
    return open_claims.select(*unit, ruling.alias("ruling"))


def stock_rulings(
    changes: DataFrame, states: DataFrame, unit: Sequence[str], stock: DataFrame
) -> DataFrame:
    """Ruling per OPEN unit and product on 'stock stays at least 0'.

    ``changes`` has (unit..., seq, bucket, product_id, change) with one row
    per unit and product; ``stock`` has (product_id, stock) for products
    whose stock is known (a product without a row, or with NULL stock,
    passes).  The stock a unit meets is the stored stock plus the changes of
    earlier APPLIED units; earlier OPEN units widen it into a range.
    """
    live = changes.join(states, list(unit), "inner").where(F.col("state") != FAILED)
    live = live.select(
        "*",
        F.when(F.col("state") == APPLIED, F.col("change")).otherwise(F.lit(0)).alias("_applied"),
        F.when(F.col("state") == OPEN, F.least(F.col("change"), F.lit(0))).otherwise(F.lit(0)).alias("_down"),
        F.when(F.col("state") == OPEN, F.greatest(F.col("change"), F.lit(0))).otherwise(F.lit(0)).alias("_up"),
    )
    summed = prior_sums(live, "product_id", "bucket", ["seq"], ["_applied", "_down", "_up"])
    with_stock = summed.where(F.col("state") == OPEN).join(stock, "product_id", "left")
    base = F.col("stock") + F.col("prior__applied") + F.col("change")
    ruling = (
        F.when(F.col("stock").isNull(), F.lit(PASS))
        .when(base + F.col("prior__down") >= 0, F.lit(PASS))
        .when(base + F.col("prior__up") < 0, F.lit(FAIL))
        .otherwise(F.lit(WAIT))
    )
    return with_stock.select(*unit, ruling.alias("ruling"))


def contested_claims(claims: DataFrame, key: Sequence[str]) -> DataFrame:
    """The claims on keys that two or more units claim; all others are surely free."""
    per_key = claims.groupBy(*key).agg(F.min("seq").alias("_first"), F.max("seq").alias("_last"))
    return claims.join(per_key.where(F.col("_first") != F.col("_last")), list(key), "left_semi")


def scarce_stock(changes: DataFrame, stock: DataFrame) -> DataFrame:
    """The rows of ``stock`` that would fall below 0 if all decreases applied and no increase did."""
    worst = changes.groupBy("product_id").agg(F.sum(F.least(F.col("change"), F.lit(0))).alias("_worst"))
    return stock.join(worst, "product_id").where(F.col("stock") + F.col("_worst") < 0).select(*stock.columns)


def decide_in_order(
    spark: SparkSession,
    units: DataFrame,
    unit: Sequence[str],
    key_claims: Sequence[tuple[DataFrame, str]],
    stock_changes: DataFrame | None,
    stock: DataFrame | None,
    work_dir: str,
) -> DataFrame:
    """Decide which units apply, in ``seq`` order, each wholly or not at all.

    ``units`` has (unit..., seq, ok) where ``ok`` is FALSE when a rule that
    needs no earlier unit already fails.  ``key_claims`` lists (claims, key)
    frames of (unit..., seq, key): a unit fails when an earlier applied unit
    claims the same key.  ``stock_changes``/``stock`` add the stock rule.
    Returns (unit..., seq, applied).  Round states are stored under
    ``work_dir``; a rerun continues from the last round that was stored to its
    end.  Every round decides at least the earliest open unit.
    """
    start = 0
    states = None
    while is_complete(spark, f"{work_dir}/round={start:05d}"):
        states, start = spark.read.parquet(f"{work_dir}/round={start:05d}"), start + 1
    if states is None:
        # Pin the inputs of the rounds once, so every round (and a resumed
        # run) reads the same small files instead of re-deriving them.  All
        # key claims go into one table tagged by kind, so each round needs a
        # single key aggregation.  What passes however the rounds go (keys
        # that one unit claims, products with stock for every decrease) is
        # left out, so the rounds only shuffle what they have to decide.
        tagged = [
            claims.select(*unit, "seq", F.lit(str(i)).alias("kind"), F.col(key).cast("string").alias("key"))
            for i, (claims, key) in enumerate(key_claims)
        ]
        if tagged:
            contested_claims(Q.union_all(tagged), ["kind", "key"]).write.mode("overwrite").parquet(f"{work_dir}/claims")
        if stock_changes is not None:
            scarce_stock(stock_changes, stock).write.mode("overwrite").parquet(f"{work_dir}/stock")
            scarce = spark.read.parquet(f"{work_dir}/stock").select("product_id")
            stock_changes.join(scarce, "product_id", "left_semi").write.mode("overwrite").parquet(f"{work_dir}/stock_changes")
        initial = units.select(
            *unit, "seq", F.when(F.col("ok"), F.lit(OPEN)).otherwise(F.lit(FAILED)).alias("state")
        )
        initial.write.mode("overwrite").parquet(f"{work_dir}/round=00000")
        states, start = spark.read.parquet(f"{work_dir}/round=00000"), 1
    claims = spark.read.parquet(f"{work_dir}/claims").where(F.col("key").isNotNull()) if key_claims else None
    if stock_changes is not None:
        stock_changes = spark.read.parquet(f"{work_dir}/stock_changes")
        stock = spark.read.parquet(f"{work_dir}/stock")

    r = start
    while not states.where(F.col("state") == OPEN).isEmpty():
        just_states = states.select(*unit, "state")
        parts = [key_rulings(claims, just_states, unit, ["kind", "key"])] if claims is not None else []
        if stock_changes is not None:
            parts.append(stock_rulings(stock_changes, just_states, unit, stock))
        if parts:
            per_unit = Q.union_all(parts).groupBy(*unit).agg(F.min("ruling").alias("ruling"))
            joined = states.join(per_unit, list(unit), "left")
        else:
            joined = states.withColumn("ruling", F.lit(None).cast("int"))
        moved = joined.select(
            *unit,
            "seq",
            F.when(F.col("state") != OPEN, F.col("state"))
            .when(F.coalesce(F.col("ruling"), F.lit(PASS)) == PASS, F.lit(APPLIED))
            .when(F.col("ruling") == FAIL, F.lit(FAILED))
            .otherwise(F.lit(OPEN))
            .alias("state"),
        )
        moved.write.mode("overwrite").parquet(f"{work_dir}/round={r:05d}")
        states, r = spark.read.parquet(f"{work_dir}/round={r:05d}"), r + 1
    return states.select(*unit, "seq", (F.col("state") == APPLIED).alias("applied"))


# ------------------------------------------------------------ single checked batches


def batch_violations(tables: Mapping[str, DataFrame], name: str, rows: DataFrame) -> DataFrame:
    """Every declared rule a batch of new rows for table ``name`` would break.

    ``tables`` maps stored table names (``shop_customers``, ...) to frames.
    Keys are checked inside the batch and against stored keys (the stored
    side narrowed by a semi-join on the batch's keys first); references
    against the parent tables; emails (customers) against stored emails and
    each other, ignoring case and accents.  Returns (rule, table_name,
    key_value, column_name, n_rows); empty means the batch may be inserted.
    """
    key = S.PRIMARY_KEYS[name]
    stored = tables[name]
    parts = []

    def tag(rule: str, df: DataFrame) -> None:
        parts.append(df.select(F.lit(rule).alias("rule"), *Q.VIOLATION_COLUMNS))

    tag("primary_key", Q.check_primary_key(rows, name, key))
    taken = rows.join(stored.select(key).join(rows.select(key), key, "left_semi").distinct(), key, "left_semi")
    tag("primary_key", Q.count_report(taken, name, key, key))
    tag("required", Q.check_not_null(rows, name, key, S.REQUIRED.get(name, [])))
    tag("range", Q.check_range(rows, name, key, S.RANGES.get(name, [])))
    tag("length", Q.check_types(rows, name, key, S.SCHEMAS[name], S.WIDTHS.get(name, {})))
    if name == "shop_orders":
        tag("status_domain", Q.check_domain(rows, name, key, "status", S.ORDER_STATUSES))
    for child, column, parent, parent_key in S.REFERENCES:
        if child == name:
            tag("foreign_key", Q.check_foreign_key(rows, name, key, column, tables[parent], parent_key))
    if name == "shop_customers":
        new = with_fold_key(rows.where(F.col("email").isNotNull()).select(key, "email"), "email", "_k")
        old = with_fold_key(stored.where(F.col("email").isNotNull()).select("email"), "email", "_k")
        old_keys = old.select("_k").join(new.select("_k"), "_k", "left_semi").distinct()
        in_batch = new.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_k")
        clash = new.join(old_keys.unionByName(in_batch).distinct(), "_k", "left_semi")
        tag("unique_email", Q.count_report(clash, name, key, "email"))
    return Q.union_all(parts)


def checked_insert(
    tables: Mapping[str, DataFrame], name: str, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to table ``name`` only if no row breaks a rule.

    Omitted columns take their declared defaults first.  Returns the new
    table (or the unchanged one) and the violations; one action decides.
    Pass a materialised ``rows`` so the validated rows are the rows written.
    """
    stored = tables[name]
    filled = Q.apply_defaults(rows, S.DEFAULTS.get(name, {}))
    filled = filled.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields])
    violations = batch_violations(tables, name, filled)
    if violations.isEmpty():
        return append_rows(stored, filled), violations
    return stored, violations


def apply_change_batch(
    tables: Mapping[str, DataFrame],
    order_rows: DataFrame,
    item_rows: DataFrame,
    stock_changes: DataFrame,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """One shop transaction, all or nothing: insert orders and their lines
    and change stock (``stock_changes``: product_id, qty_change).

    Lines are checked against the candidate orders (stored plus the new
    ones); changed stock must stay at least 0.  Returns the new tables when
    nothing is violated, otherwise the original tables, plus the violations.
    """
    def filled(name: str, rows: DataFrame) -> DataFrame:
        rows = Q.apply_defaults(rows, S.DEFAULTS.get(name, {}))
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in tables[name].schema.fields])

    orders_new = filled("shop_orders", order_rows)
    items_new = filled("shop_order_items", item_rows)
    candidate = dict(tables)
    candidate["shop_orders"] = append_rows(tables["shop_orders"], orders_new)
    delta = stock_changes.groupBy("product_id").agg(F.sum("qty_change").alias("_delta"))
    changed = tables["shop_products"].join(delta, "product_id", "left_semi")
    products = tables["shop_products"].join(delta, "product_id", "left")
    products = update_where(
        products, F.col("_delta").isNotNull(), {"stock_qty": F.col("stock_qty") + F.col("_delta")}
    ).select(*tables["shop_products"].columns)
    changed_after = products.join(changed.select("product_id"), "product_id", "left_semi")
    stock_rule = [r for r in S.RANGES["shop_products"] if r[0] == "stock_qty"]
    violations = Q.union_all(
        [
            batch_violations(tables, "shop_orders", orders_new),
            batch_violations(candidate, "shop_order_items", items_new),
            Q.check_range(changed_after, "shop_products", "product_id", stock_rule).select(
                F.lit("range").alias("rule"), *Q.VIOLATION_COLUMNS
            ),
        ]
    )
    if not violations.isEmpty():
        return dict(tables), violations
    out = dict(tables)
    out["shop_orders"] = candidate["shop_orders"]
    out["shop_order_items"] = append_rows(tables["shop_order_items"], items_new)
    out["shop_products"] = products
    return out, violations
