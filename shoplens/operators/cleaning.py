"""Profiling and cleaning of a text table such as the product listing export.

Profiles (shape, schema, missing counts, inferred types) are single-pass
aggregates whose result has one row per column.  Cleaning steps are narrow
(filters and projections in one stage) except duplicate removal, which is an
aggregation over the data columns and keeps the lowest line number, so the
surviving row is deterministic and a group of repeats, however large, is
combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    MISSING_TOKENS,
    is_missing,
    null_if_missing,
    parse_decimal_text,
    strip_whitespace,
)
from shoplens.sources.tables import literal_rows


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (repeats included) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return literal_rows(df.sparkSession, "position int, column_name string, data_type string", rows)


def missing_flag(field: T.StructField) -> F.Column:
    """TRUE when a value is missing: NULL, a missing token (text), NaN (floating)."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return is_missing(c)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_missing(df: DataFrame) -> DataFrame:
    """One row per column: column_name and missing_count, in one scan."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(missing_flag(f)).alias(f"_{i}") for i, f in enumerate(fields)])
    pairs = ", ".join(f"'{f.name}', `_{i}`" for i, f in enumerate(fields))
    return counts.selectExpr(f"stack({len(fields)}, {pairs}) AS (column_name, missing_count)")


def any_missing(df: DataFrame, columns: Sequence[str] | None = None) -> F.Column:
    """TRUE when any of ``columns`` (default all) holds a missing value."""
    columns = list(columns or df.columns)
    by_name = {f.name: f for f in df.schema.fields}
    cond = F.lit(False)
    for c in columns:
        cond = cond | missing_flag(by_name[c])
    return cond


def nulls_for_missing_tokens(df: DataFrame) -> DataFrame:
    """Replace missing tokens in text columns by NULL."""
    return df.select(
        [
            (null_if_missing(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop every row with a missing value in any of ``columns`` (default all)."""
    return df.where(~any_missing(df, columns))


def drop_duplicates(df: DataFrame, order_key: str | None = None) -> DataFrame:
    """Keep one row per group of rows equal in every column but ``order_key``
    (NULLs equal): the one with the smallest ``order_key``.  Without an order
    key, one copy of each group of identical rows."""
    if order_key is None:
        return df.dropDuplicates()
    data = [c for c in df.columns if c != order_key]
    kept = df.groupBy(*data).agg(F.min(order_key).alias(order_key))
    return kept.select(*df.columns)


def constant_column(df: DataFrame, name: str, value, dtype: str = "int") -> DataFrame:
    """Set ``name`` to ``value`` on every row (replacing an existing column)."""
    return df.withColumn(name, F.lit(value).cast(dtype))


def derived_amount(df: DataFrame, price: str, quantity: str, name: str = "total_amount") -> DataFrame:
    """``name`` = ``price`` times ``quantity`` (NULL when either is NULL)."""
    return df.withColumn(name, F.col(price) * F.col(quantity))


def infer_types(df: DataFrame) -> DataFrame:
    """Per column: the type a type-inferring CSV reader would pick.

    'bigint' when every non-missing value is a signed integer, else 'double'
    when every one is a plain decimal, else 'string'; a column with no value
    is 'double'.  Non-text columns keep their own type name.  One scan.
    """
    aggs = []
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f.name)
        present = ~missing_flag(f)
        aggs.append(F.count_if(present).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(present & c.rlike(INTEGER_PATTERN)).alias(f"i{i}"))
            aggs.append(F.count_if(present & c.rlike(DECIMAL_PATTERN)).alias(f"d{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        n = F.col(f"n{i}")
        if isinstance(f.dataType, T.StringType):
            kind = (
                F.when(n == 0, F.lit("double"))
                .when(F.col(f"i{i}") == n, F.lit("bigint"))
                .when(F.col(f"d{i}") == n, F.lit("double"))
                .otherwise(F.lit("string"))
            )
        else:
            kind = F.lit(f.dataType.simpleString())
        rows.append(F.struct(F.lit(f.name).alias("column_name"), kind.alias("inferred_type"), n.alias("n_values")))
    return counts.select(F.inline(F.array(*rows)))


def normalised_field(c: str) -> F.Column:
    """Trimmed (Unicode white space) and lower-cased; NULL for a missing value.

    The token test runs on the result, so ' NA ', 'NA' and 'na' are the same
    missing value.
    """
    t = F.lower(strip_whitespace(c))
    return F.when(~t.isin(sorted({token.lower() for token in MISSING_TOKENS})), t)


def _digest(columns: list[F.Column]) -> F.Column:
    """SHA-256 of several texts; their lengths keep them apart, and NULL differs from every text."""
    parts = [F.coalesce(F.concat(F.char_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def near_duplicate_groups(df: DataFrame, order_key: str) -> DataFrame:
    """Groups of two or more rows equal after normalising every data column.

    One row per group: first_line (smallest ``order_key``), n_lines, and
    n_variants (distinct unnormalised tuples).  Rows are told apart by digests
    of their columns, so the texts themselves are not shuffled.  Two aggregations,
    both combined map-side; no row pairs are formed.
    """
    data = [c for c in df.columns if c != order_key]
    keyed = df.select(
        order_key, _digest([normalised_field(c) for c in data]).alias("_norm"), _digest([F.col(c) for c in data]).alias("_raw")
    )
    variants = keyed.groupBy("_norm", "_raw").agg(F.count(F.lit(1)).alias("_lines"), F.min(order_key).alias("_first"))
    groups = variants.groupBy("_norm").agg(
        F.min("_first").alias("first_line"),
        F.sum("_lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_variants"),
    )
    return groups.where(F.col("n_lines") >= 2).select("first_line", "n_lines", "n_variants")


def parse_price(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Text price to double (plain decimal after trimming spaces, else NULL)."""
    return df.withColumn(name or column, parse_decimal_text(column))


def clean_pipeline(
    df: DataFrame, price: str, order_key: str, deduplicate: bool = True, quantity: str = "quantity"
) -> DataFrame:
    """Drop rows with a missing value, optionally keep one row per group of
    repeats (lowest ``order_key``), read ``price`` as a number (rows whose
    price is not a plain decimal are dropped as missing), set ``quantity``
    to 1 and derive ``total_amount`` = price * quantity."""
    kept = drop_missing(df)
    if deduplicate:
        kept = drop_duplicates(kept, order_key)
    priced = parse_price(kept, price).where(F.col(price).isNotNull())
    return derived_amount(constant_column(priced, quantity, 1, "int"), price, quantity)
