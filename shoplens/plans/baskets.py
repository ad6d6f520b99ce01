"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table


def frequent_companions(lines: DataFrame, k: int = 5, cell: int = 200) -> DataFrame:
    """For each product the ``k`` others with the largest share of common orders.

    ``lines`` has (order_id, product_id), repeats allowed.  The share of two products is the
    number of orders with both, divided by that with either; equal shares go
    by the companion's id.  An order of more than ``cell`` products is dealt into blocks, and every
    two blocks meet on their own, so that the pairs of one very large order
    are the work of many tasks.  Pairs are counted before they are shuffled, and
    only ``k`` companions per product and task go into the ranking.
    """
    held = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    totals = held.groupBy("product_id").agg(F.count("*").alias("n"))
    size = F.count("*").over(Window.partitionBy("order_id"))
    dealt = held.withColumn("blocks", F.ceil(size / cell)).withColumn("products", size).where("products > 1")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = dealt.select("order_id", F.col("product_id").alias("a"), F.col("own").alias("row"), every.alias("column"))
    right = dealt.select("order_id", F.col("product_id").alias("b"), every.alias("row"), F.col("own").alias("column"))
    pairs = left.join(right, ["order_id", "row", "column"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("n_together"))
    pairs = pairs.join(totals.toDF("a", "n_a"), "a").join(totals.toDF("b", "n_b"), "b")
    pairs = pairs.withColumn("share", F.col("n_together") / (F.col("n_a") + F.col("n_b") - F.col("n_together")))
    both = pairs.select(
        F.inline(F.expr("array(struct(a as product_id, b as companion_id), struct(b as product_id, a as companion_id))")), "n_together", "share"
    )
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("share"), "companion_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select("product_id", "rank", "companion_id", "n_together", "share")


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that most typically share its orders."""
    return frequent_companions(read_table(spark, data_dir, "shop_order_items"), k)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
n AS (SELECT product_id, COUNT(*) AS n FROM l GROUP BY product_id),
p AS (SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS n_together
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
s AS (SELECT p.*, n_together / (x.n + y.n - n_together) AS share
      FROM p JOIN n x ON p.product_id = x.product_id JOIN n y ON p.companion_id = y.product_id),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY share DESC, companion_id) AS INTEGER) AS rank FROM s)
SELECT product_id, rank, companion_id, n_together, share FROM r WHERE rank <= 5
"""
