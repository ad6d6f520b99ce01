"""Integrity rules as data-quality queries.

Parquet tables enforce no key, unique, check or reference constraint, so each
declared rule becomes a query that returns its violations; an empty result
means the data is valid.  All rules report in one shape::

    table_name string, key_value bigint, column_name string, n_rows bigint

Scale notes: every rule is one scan of its table plus one aggregation keyed
by (key, column), combined map-side; a hot key costs one partial-aggregate
row per task.  Reference checks are anti-joins: the parent side is only its
key column, and adaptive execution either broadcasts it (when its runtime
size is small) or splits skewed child partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import with_fold_key
from shoplens.sources.tables import literal_rows

VIOLATION_COLUMNS = ["table_name", "key_value", "column_name", "n_rows"]


def count_report(df: DataFrame, table: str, key: str, column: Column | str) -> DataFrame:
    """Count rows per (key value, column name) in the shared report shape."""
    column = F.lit(column) if isinstance(column, str) else column
    return (
        df.select(F.col(key).cast("bigint").alias("key_value"), column.alias("column_name"))
        .groupBy("key_value", "column_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table).alias("table_name"), "key_value", "column_name", "n_rows")
    )


def _per_column_flags(df: DataFrame, table: str, key: str, flags: Mapping[str, Column]) -> DataFrame:
    """Rows failing any of ``flags`` (column name -> TRUE when violated),
    exploded to one row per failed column, then counted per key and column."""
    if not flags:
        return empty_report(df.sparkSession)
    any_failed = None
    for cond in flags.values():
        any_failed = cond if any_failed is None else (any_failed | cond)
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]), lambda x: x.isNotNull()
    )
    exploded = df.where(any_failed).select(key, F.explode(failed).alias("_column"))
    return count_report(exploded, table, key, F.col("_column"))


def check_value_rules(df: DataFrame, table: str, key: str, flags: Mapping[tuple[str, str], Column]) -> DataFrame:
    """Several row rules of one table in a single scan.

    ``flags`` maps (rule, column) to a condition that is TRUE when violated.
    Failing rows are exploded to one row per failed (rule, column) and
    counted per key: (rule, table_name, key_value, column_name, n_rows).
    """
    any_failed = F.lit(False)
    for cond in flags.values():
        any_failed = any_failed | cond
    failed = F.filter(
        F.array(
            *[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))
              for (rule, column), cond in flags.items()]
        ),
        lambda x: x.isNotNull(),
    )
    exploded = df.where(any_failed).select(key, F.explode(failed).alias("_f"))
    counted = exploded.groupBy(F.col("_f.rule").alias("rule"), F.col(key).cast("bigint").alias("key_value"),
                               F.col("_f.column").alias("column_name")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("rule", F.lit(table).alias("table_name"), "key_value", "column_name", "n_rows")


def empty_report(spark) -> DataFrame:
    """An empty violation report."""
    return literal_rows(spark, "table_name string, key_value bigint, column_name string, n_rows bigint", [])


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """All rows of ``parts`` (columns matched by name), repeats kept."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ keys


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or held by two or more stored rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.where(F.col(key).isNull() | (F.col("n_rows") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        F.lit(key).alias("column_name"),
        "n_rows",
    )


def check_key_versions(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys whose stored rows differ in some column (not mere exact repeats).

    Keys held by one row cannot conflict, so the rows are first counted per
    key (only the key column is shuffled, combined map-side) and only the
    rows of repeated keys are grouped whole (NULLs equal) to count versions.
    """
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    candidates = df.join(repeated.select(key), key, "left_semi")
    versions = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(F.count(F.lit(1)).alias("n_versions")).where(F.col("n_versions") >= 2)
    return per_key.join(repeated, key, "inner").select(
        F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "n_rows", "n_versions"
    )


def check_unique(df: DataFrame, table: str, key: str, column: str, fold: bool = True) -> DataFrame:
    """Rows whose ``column`` equals the value of a row with a different
    ``key``, reported per key; with ``fold`` values are compared after case
    folding and accent removal, otherwise byte for byte.  NULL is ignored.

    Two rows of the same key sharing a value are no violation.  The shared
    values are found per (folded) value (count of distinct keys), never by
    pairing rows.
    """
    present = df.where(F.col(column).isNotNull()).select(key, column)
    keyed = with_fold_key(present, column, "_fold") if fold else present.withColumn("_fold", F.col(column))
    per_key_value = keyed.groupBy("_fold", key).agg(F.count(F.lit(1)).alias("_n"))
    shared = (
        # the row count keeps both uses of per_key_value alike, so that Spark computes it once
        per_key_value.groupBy("_fold")
        .agg(F.count(F.lit(1)).alias("_keys"), F.sum("_n").alias("_rows"))
        .where((F.col("_keys") >= 2) & (F.col("_rows") >= 2))
    )
    violating = per_key_value.join(shared, "_fold", "left_semi")
    return violating.groupBy(key).agg(F.sum("_n").cast("bigint").alias("n_rows")).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        F.lit(column).alias("column_name"),
        "n_rows",
    )


def check_shared_value(df: DataFrame, column: str, key: str, count_alias: str) -> DataFrame:
    """Values of ``column`` (NULL ignored) held by two or more distinct keys."""
    pairs = df.where(F.col(column).isNotNull()).select(column, key).distinct()
    counts = pairs.groupBy(column).agg(F.count(F.lit(1)).alias(count_alias))
    return counts.where(F.col(count_alias) >= 2)


# ------------------------------------------------------------ values


def check_not_null(df: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows with NULL in a required column; empty strings pass."""
    return _per_column_flags(df, table, key, {c: F.col(c).isNull() for c in columns})


def range_violation(column: str, low, low_inclusive: bool, high, high_inclusive: bool) -> Column:
    """TRUE only when the range rule is definitely FALSE; NULL passes."""
    c = F.col(column)
    rule = F.lit(True)
    if low is not None:
        rule = rule & ((c >= F.lit(low)) if low_inclusive else (c > F.lit(low)))
    if high is not None:
        rule = rule & ((c <= F.lit(high)) if high_inclusive else (c < F.lit(high)))
    return F.coalesce(~rule, F.lit(False))


def check_range(df: DataFrame, table: str, key: str, rules: Sequence[tuple]) -> DataFrame:
    """Rows breaking value-range rules ``(column, low, low_incl, high, high_incl)``."""
    return _per_column_flags(df, table, key, {r[0]: range_violation(*r) for r in rules})


def check_domain(df: DataFrame, table: str, key: str, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is present and not one of ``allowed`` (byte for byte)."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
    return count_report(bad, table, key, column)


def check_width(df: DataFrame, table: str, key: str, widths: Mapping[str, int]) -> DataFrame:
    """Text values longer than their declared width, in characters."""
    return _per_column_flags(
        df, table, key, {c: F.coalesce(F.char_length(c) > F.lit(n), F.lit(False)) for c, n in widths.items()}
    )


def check_types(df: DataFrame, table: str, key: str, schema, widths: Mapping[str, int] | None = None) -> DataFrame:
    """Values that do not fit their declared type or width.

    ``schema`` is a StructType (or list of fields): a present value violates
    when ``try_cast`` to the declared type gives NULL (wrong format, or too
    many integer digits for a decimal); ``widths`` adds character limits.
    """
    flags = {}
    for field in schema.fields if hasattr(schema, "fields") else schema:
        if field.name in df.columns and field.dataType != df.schema[field.name].dataType:
            c = F.col(field.name)
            flags[field.name] = c.isNotNull() & c.try_cast(field.dataType).isNull()
    for column, n in (widths or {}).items():
        over = F.coalesce(F.char_length(column) > F.lit(n), F.lit(False))
        flags[column] = (flags[column] | over) if column in flags else over
    return _per_column_flags(df, table, key, flags)


def check_foreign_key(
    child: DataFrame, table: str, key: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    refs = child.select(key, column).where(F.col(column).isNotNull())
    parents = parent.select(F.col(parent_key).alias(column)).distinct()
    orphans = refs.join(parents, column, "left_anti")
    return count_report(orphans, table, key, column)


def apply_defaults(df: DataFrame, defaults: Mapping[str, object], omitted_is_null: bool = False) -> DataFrame:
    """Fill omitted columns with declared defaults.

    A column absent from ``df`` is added with its default.  With
    ``omitted_is_null`` (sources where NULL means 'not sent'), NULL values
    are replaced too; otherwise an explicit NULL stays NULL.
    """
    out = df
    for column, value in defaults.items():
        if column not in df.columns:
            out = out.withColumn(column, F.lit(value))
        elif omitted_is_null:
            out = out.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))
    return out
