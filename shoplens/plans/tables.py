"""Jobs that store tables: typed loading into a namespace, and a file layout
that lets status and date filters skip data.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.pricing import as_date
from shoplens.operators.relational import table_row_counts
from shoplens.sources.schemas import CUSTOMERS, NAMESPACE_NAMES, ORDERS
from shoplens.sources.tables import fresh_dir, read_table, run_dir


def load_typed_tables(
    spark: SparkSession, data_dir: str, database: str = "shop", location: str | None = None
) -> dict[str, str]:
    """Store the four raw shop tables, typed as declared and rows unchanged,
    as ``customers``, ``products``, ``orders`` and ``order_items`` in one
    namespace.  A rerun replaces the tables.  Returns name -> qualified name.
    """
    location = location or run_dir(spark, "shop_tables_load", data_dir, database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    stored = {}
    for raw_name, name in NAMESPACE_NAMES.items():
        qualified = f"`{database}`.`{name}`"
        (
            read_table(spark, data_dir, raw_name)
            .write.mode("overwrite")
            .format("parquet")
            .option("path", f"{location}/{name}")
            .saveAsTable(qualified)
        )
        stored[name] = qualified
    return stored


def shop_tables_load(spark: SparkSession, data_dir: str, database: str = "shop") -> DataFrame:
    """Load the typed shop tables into ``database`` and report each one's row
    count (read from the stored tables, so it counts what was written)."""
    stored = load_typed_tables(spark, data_dir, database)
    return table_row_counts({name: spark.table(qualified) for name, qualified in stored.items()})


def clustered_write(
    df: DataFrame, path: str, partition_by: str, sort_by: str, spread_by: str, n_ranges: int | None = None
) -> None:
    """Write ``df`` partitioned by ``partition_by`` and sorted by ``sort_by``.

    Range partitioning on these two and ``spread_by``, a column of many values,
    gives each task one contiguous slice, so a large partition value, and even
    one busy value of ``sort_by`` in it, is split over several tasks and files.
    Every file covers a narrow ``sort_by`` range whose
    Parquet min/max statistics let range filters skip it.
    """
    n = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, F.col(partition_by).asc_nulls_last(), F.col(sort_by).asc_nulls_last(), spread_by)
        .sortWithinPartitions(partition_by, sort_by)
        .write.mode("overwrite")
        .partitionBy(partition_by)
        .parquet(path)
    )


def orders_clustered_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    status: str = "Delivered",
    since: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Write orders partitioned by status and sorted by date, then read back
    the orders with ``status`` placed on or after ``since``.

    The read-back filter prunes to one status folder and pushes the date
    bound into the Parquet scan.
    """
    out_dir = out_dir or fresh_dir(spark, "orders_clustered_write")
    clustered_write(read_table(spark, data_dir, "shop_orders"), out_dir, "status", "order_date", "order_id")
    stored = spark.read.schema(ORDERS).parquet(out_dir)
    wanted = stored.where((F.col("status") == F.lit(status)) & (F.col("order_date") >= F.lit(as_date(since))))
    return wanted.select(*ORDERS.fieldNames())


def tiled_write(df: DataFrame, path: str, first: str, second: str, spread_by: str, n_files: int) -> None:
    """Write ``df`` to about ``n_files`` files so that a filter on ``first`` or on ``second`` alone reads few of them.

    The values of ``first`` are cut into strips of about equally many rows, as many as the square root of the
    number of files, and each strip is cut along ``second``.  So a file covers a narrow range of both columns, and its Parquet
    statistics rule it out for most filters on either.  One value with very many rows
    is a strip of its own with more files; ``spread_by`` splits rows that are equal in both.
    """
    cuts = df.select(first, second, spread_by).repartitionByRange(math.isqrt(n_files), first, second, spread_by)
    cuts = cuts.withColumn("_part", F.spark_partition_id()).groupBy("_part").agg(F.min(first).alias("start"))
    starts = sorted(r.start for r in cuts.select("start").where("start is not null").distinct().collect())
    reached = [F.when(F.col(first) >= F.lit(start), 1).otherwise(0) for start in starts]
    strip = sum(reached, F.lit(0)).alias("_strip")
    tiled = df.select("*", strip).repartitionByRange(n_files, "_strip", second, first, spread_by)
    tiled.sortWithinPartitions(first, second).drop("_strip").write.mode("overwrite").parquet(path)


def customers_two_filter_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city: str = "Gatisol",
    joined: tuple[dt.date, dt.date] = (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
    n_files: int | None = None,
) -> DataFrame:
    """Write the customers once, laid out for filters on city and on join date, and read them back with each.

    Returns the customers of ``city`` and those who joined between the two dates, marked by ``filter_name``.
    Without ``n_files`` there is one file per shuffle partition, 64 at least.
    """
    out_dir = out_dir or fresh_dir(spark, "customers_two_filter_write")
    n_files = n_files or max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tiled_write(read_table(spark, data_dir, "shop_customers"), out_dir, "city", "join_date", "customer_id", n_files)
    stored = spark.read.schema(CUSTOMERS).parquet(out_dir)
    filters = {"city": F.col("city") == city, "join_date": F.col("join_date").between(*joined)}
    found = [stored.where(wanted).select(F.lit(name).alias("filter_name"), "*") for name, wanted in filters.items()]
    return found[0].unionByName(found[1])


CUSTOMERS_TWO_FILTER_WRITE_SQL = """
SELECT 'city' AS filter_name, * FROM shop_customers WHERE city = 'Gatisol'
UNION ALL SELECT 'join_date', * FROM shop_customers WHERE join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

ORDERS_CLUSTERED_WRITE_SQL = (
    "SELECT * FROM shop_orders WHERE status = 'Delivered' AND order_date >= DATE '2025-01-01'"
)

SHOP_TABLES_LOAD_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM shop_customers
UNION ALL SELECT 'products', COUNT(*) FROM shop_products
UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM shop_order_items
"""
