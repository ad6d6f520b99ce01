"""What a new export holds, column by column, before anything relies on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.quality import union_all
from shoplens.sources.tables import table_path

EXPORTED = ["shop_customers", "shop_products", "shop_orders", "shop_order_items", "product_listings"]


def _comparable(field: T.StructField) -> Column:
    """The column itself, or its text where the type has no order."""
    nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))
    value = F.col(f"`{field.name}`")
    return F.to_json(value) if nested else value


def profile_columns(df: DataFrame, table: str, error: float = 0.01) -> DataFrame:
    """One row per column of ``df``: type, rows, NULLs, distinct values, and the smallest and largest value as text.

    The table is read once.  Distinct values are counted with sketches that the tasks
    fill and Spark merges; ``error`` is their relative standard deviation.  Columns that
    hold lists, maps or structs are compared by their JSON text.
    """
    measured = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(f"`{f.name}`").isNull()).alias("n_null"),
            F.approx_count_distinct(_comparable(f), error).cast("double").alias("approx_distinct"),
            F.min(_comparable(f)).cast("string").alias("min_value"),
            F.max(_comparable(f)).cast("string").alias("max_value"),
        )
        for i, f in enumerate(df.schema.fields, 1)
    ]
    return df.agg(F.array(*measured).alias("columns")).select(F.inline("columns"))


def export_column_profile(spark: SparkSession, data_dir: str, tables: Sequence[str] = EXPORTED) -> DataFrame:
    """Profile every column that the exported tables really have, with the types they are stored in."""
    return union_all([profile_columns(spark.read.parquet(table_path(data_dir, t)), t) for t in tables])
