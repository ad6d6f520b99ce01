"""Sales along several dimensions at once."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

DIMENSIONS = ["state", "category", "month"]
SUBSETS = [names for n in range(len(DIMENSIONS) + 1) for names in itertools.combinations(DIMENSIONS, n)]
MEASURES = ["n_lines", "units", "net"]


def with_subtotals(sales: DataFrame) -> DataFrame:
    """Each row once for every subset of the dimensions; ``states`` lists the states that a row counts for."""
    rows = [
        F.struct(
            F.lit(",".join(names)).alias("grouped_by"),
            (F.col("states") if "state" in names else F.array(F.lit(None).cast("string"))).alias("in_states"),
            *[(F.col(d) if d in names else F.lit(None).cast(sales.schema[d].dataType)).alias(f"by_{d}") for d in DIMENSIONS[1:]],
        )
        for names in SUBSETS
    ]
    kept = [c for c in sales.columns if c not in {"states", *DIMENSIONS}]
    rolled = sales.select(*kept, F.inline(F.array(*rows)))
    return rolled.select(
        *kept, "grouped_by", F.explode("in_states").alias("state"), F.col("by_category").alias("category"), F.col("by_month").alias("month")
    )


def buyer_subtotals(bought: DataFrame) -> DataFrame:
    """Result rows with their ``n_customers`` from (customer_id, category, month, states, measures).

    A customer's rows are added up for each subset of category and month first.  This needs no
    shuffle, as the join with their states has brought them together.
    """
    cuts = [
        F.struct(F.lit(",".join(names)).alias("cut"), *[(F.col(d) if d in names else F.lit(None).cast(bought.schema[d].dataType)).alias(d) for d in DIMENSIONS[1:]])
        for names in SUBSETS
        if "state" not in names
    ]
    sums = [F.sum(m).alias(m) for m in MEASURES]
    buyers = bought.select("customer_id", "states", *MEASURES, F.inline(F.array(*cuts)))
    buyers = buyers.groupBy("customer_id", "states", "cut", *DIMENSIONS[1:]).agg(*sums)
    with_state = F.when(F.col("cut") == "", "state").otherwise(F.concat(F.lit("state,"), "cut"))
    both = F.array(
        F.struct(F.col("cut").alias("grouped_by"), F.array(F.lit(None).cast("string")).alias("in_states")),
        F.struct(with_state.alias("grouped_by"), F.col("states").alias("in_states")),
    )
    rows = buyers.select(*DIMENSIONS[1:], *MEASURES, F.inline(both)).withColumn("state", F.explode("in_states"))
    return rows.groupBy("grouped_by", *DIMENSIONS).agg(*sums, F.count("*").alias("n_customers"))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by customer state, product category and order month, with every subtotal and the number of buyers.

    A line counts if its order, product and customer are stored.  Where stored versions of these disagree,
    it counts for each, but only once in a result row.

    Lines are added up per order and product, then per customer, category and month, before the
    customers are joined and subtotals are formed: a customer or order with a large part of all lines is
    small by then.  Only sales whose order or product has several versions are followed one by one.
    Copies of a line meet where its order and product are added up, so lines are shuffled once for both.
    """
    customers, products, orders, items = (
        read_table(spark, data_dir, t) for t in ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
    )
    amount = F.col("quantity") * F.col("unit_price") * (100 - F.coalesce("discount_pct", F.lit(0).cast("decimal(5,2)")))
    lines = items.repartition("order_id", "product_id").dropDuplicates(["item_id", "order_id", "product_id"]).groupBy("order_id", "product_id")
    lines = lines.agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("units"), F.sum(amount).alias("net"))
    # One-field structs keep NULL, which is a value here, in the collected sets.
    placed = orders.groupBy("order_id").agg(F.collect_set(F.struct("customer_id", F.trunc("order_date", "month").alias("month"))).alias("placed"))
    kinds = products.groupBy("product_id").agg(F.collect_set(F.struct("category")).alias("kinds"))
    homes = customers.groupBy("customer_id").agg(F.collect_set(F.struct("state")).getField("state").alias("states"))

    sales = lines.join(placed, "order_id").join(kinds, "product_id")
    sales = sales.withColumn("several", (F.size("placed") > 1) | (F.size("kinds") > 1))
    sales = sales.select("*", F.inline("placed")).select("*", F.inline("kinds")).drop("placed", "kinds")

    keys = ["grouped_by", *DIMENSIONS]
    bought = sales.groupBy("customer_id", "category", "month").agg(*[F.sum(F.when(~F.col("several"), F.col(m))).alias(m) for m in MEASURES])
    followed = with_subtotals(sales.where("several").join(homes, "customer_id"))
    once = followed.dropDuplicates([*keys, "order_id", "product_id"]).select(*keys, *MEASURES, F.lit(0).cast("bigint").alias("n_customers"))
    return buyer_subtotals(bought.join(homes, "customer_id")).unionByName(once).groupBy(*keys).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("units").alias("units"),
        (F.sum("net").cast("double") / 100).alias("net"),
        F.sum("n_customers").alias("n_customers"),
    )


SALES_SUBTOTALS_SQL = """
WITH sale AS (
  SELECT DISTINCT i.item_id, i.quantity, i.quantity * i.unit_price * (100 - COALESCE(i.discount_pct, 0)) AS amount,
         c.customer_id, c.state, p.category, date_trunc('month', o.order_date)::DATE AS month
  FROM shop_order_items i JOIN shop_orders o USING (order_id) JOIN shop_products p USING (product_id)
  JOIN shop_customers c ON c.customer_id = o.customer_id)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{",".join(names)}' AS grouped_by, {", ".join(d if d in names else f"NULL AS {d}" for d in DIMENSIONS)},
  COUNT(*) AS n_lines, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(amount) AS DOUBLE) / 100 AS net,
  CAST(ANY_VALUE(buyers) AS BIGINT) AS n_customers
FROM (SELECT DISTINCT item_id, quantity, amount, {"".join(d + ", " for d in names)}buyers
      FROM sale JOIN (SELECT {"".join(f"{d} AS {d}_, " for d in names)}COUNT(DISTINCT customer_id) AS buyers FROM sale GROUP BY ALL)
      ON {" AND ".join(f"{d} IS NOT DISTINCT FROM {d}_" for d in names) or "TRUE"}) GROUP BY {", ".join(names) or "()"} HAVING COUNT(*) > 0"""
    for names in SUBSETS
)
