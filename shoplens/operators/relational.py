"""Relational building blocks: projections, filters, grouped reports,
joins, sorts and previews, as plain DataFrame -> DataFrame functions.

They only declare the logical plan; Catalyst prunes columns, pushes the
filters into the Parquet scan, and picks the join strategy (a broadcast
only when its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``,
re-checked at run time by adaptive execution).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.pricing import in_year
from shoplens.functions.text import col_of


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The columns ``cols``, in that order."""
    return df.select(*cols)


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` byte for byte (NULL never matches)."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is not NULL and differs from ``value``."""
    return df.where(F.col(column) != F.lit(value))


def filter_greater(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``value``; NULL is excluded."""
    return df.where(F.col(column) > F.lit(value))


def filter_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Inclusive range; NULL is excluded."""
    return df.where(F.col(column).between(F.lit(low), F.lit(high)))


def filter_from(df: DataFrame, column: str, start) -> DataFrame:
    """Rows whose ``column`` is on or after ``start``; NULL is excluded."""
    return df.where(F.col(column) >= F.lit(start))


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Rows whose date ``column`` falls in ``year``, as a range both Parquet bounds can use."""
    return df.where(in_year(column, year))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is one of ``values``."""
    return df.where(F.col(column).isin(list(values)))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (NULLs equal)."""
    return df.select(*cols).distinct()


def count_rows(df: DataFrame, alias: str) -> DataFrame:
    """One row with the row count; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def exact_sum(c: str | Column, precision: int = 22, scale: int = 2) -> Column:
    """Decimal sum (never via double), typed decimal(precision, scale)."""
    return F.sum(col_of(c)).cast(f"decimal({precision},{scale})")


def count_where(cond: Column) -> Column:
    """Count of rows where ``cond`` is TRUE; NULL on empty input, like
    ``SUM(CASE WHEN cond THEN 1 ELSE 0 END)``."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def sort_desc(df: DataFrame, column: str, *ties: str) -> DataFrame:
    """Descending on ``column`` (NULL last), ties ascending (NULL last)."""
    return df.orderBy(F.desc_nulls_last(column), *[F.asc_nulls_last(t) for t in ties])


def head_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """First ``n`` rows by ``order_by``; a top-k, not a full sort."""
    return df.orderBy(F.asc(order_by)).limit(n)


def tail_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Last ``n`` rows by ``order_by``, returned in ascending order."""
    return df.orderBy(F.desc(order_by)).limit(n).orderBy(F.asc(order_by))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k and a merge of k rows
    per partition, so the ranking window below only sees k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION``: rows of both inputs, identical rows (NULLs equal) once."""
    return a.unionByName(b).distinct()


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_of(c), "month")


def extract_year(c: str | Column) -> Column:
    """Calendar year of a date as an int (for projection; filter with a range)."""
    return F.year(col_of(c)).cast("int")


def stamp_date(df: DataFrame, column: str, as_of: dt.date | None = None) -> DataFrame:
    """Fill ``column`` with ``as_of``, or with the current date when not given."""
    value = F.lit(as_of) if as_of is not None else F.current_date()
    return df.withColumn(column, value)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: table_name and row_count (repeats included)."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def outer_join_parts(left: DataFrame, right: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three parts of any outer join on ``key``: matched pairs (inner
    join), left rows with no match, right rows with no match.

    Adaptive execution splits a skewed key only on some sides of a join and
    never in a full outer join.  Here pairs come from an inner join, which
    it can split, and unmatched rows from anti-joins against the other
    side's distinct keys, where de-duplication collapses a hot key to one
    row.  NULL keys never match.  Non-key column names must not clash.
    """
    matched = left.join(right, key, "inner")
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    left_keys = left.select(key).where(F.col(key).isNotNull()).distinct()
    return matched, left.join(right_keys, key, "left_anti"), right.join(left_keys, key, "left_anti")


def _padded(df: DataFrame, columns: Sequence) -> DataFrame:
    """``df`` with NULL columns of the given fields in the given order."""
    present = set(df.columns)
    return df.select(
        *[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in columns]
    )


def _join_fields(left: DataFrame, right: DataFrame, key: str) -> list:
    fields = [left.schema[key]]
    fields += [f for f in left.schema.fields if f.name != key]
    fields += [f for f in right.schema.fields if f.name != key]
    return fields


def left_outer_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)``, built from skew-splittable parts."""
    matched, left_only, _ = outer_join_parts(left, right, key)
    fields = _join_fields(left, right, key)
    return _padded(matched, fields).unionByName(_padded(left_only, fields))


def right_outer_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left RIGHT JOIN right USING (key)``, built from skew-splittable parts."""
    matched, _, right_only = outer_join_parts(left, right, key)
    fields = _join_fields(left, right, key)
    return _padded(matched, fields).unionByName(_padded(right_only, fields))


def full_outer_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left FULL JOIN right USING (key)`` (the key from whichever side has
    it), built from skew-splittable parts."""
    matched, left_only, right_only = outer_join_parts(left, right, key)
    fields = _join_fields(left, right, key)
    return _padded(matched, fields).unionByName(_padded(left_only, fields)).unionByName(_padded(right_only, fields))


def _marked(rows: DataFrame, column: str, listed: DataFrame, key: str, bits: int, how: str) -> DataFrame:
    """``rows`` with ``__marked``: whether the bit of ``column`` is set by a ``key`` value of ``listed``."""

    def bit(name: str):
        return F.pmod(F.xxhash64(name), F.lit(bits))

    marked = listed.select(bit(key).alias("bit")).groupBy(F.shiftright("bit", 6).alias("__word"))
    marked = marked.agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("__mask"))
    found = rows.withColumn("__bit", bit(column)).withColumn("__word", F.shiftright("__bit", 6)).join(F.broadcast(marked), "__word", how)
    found = found.withColumn("__marked", F.expr("shiftright(coalesce(__mask, 0L), int(__bit % 64)) & 1 = 1"))
    return found.drop("__bit", "__word", "__mask")


def only_listed(rows: DataFrame, column: str, listed: DataFrame, key: str, bits: int = 1 << 25) -> DataFrame:
    """Leave out most of the ``rows`` whose ``column`` is not among the ``key`` values of ``listed``.

    For use before a join, so that only rows which can match are shuffled.  The values set
    bits in a map of ``bits``, which is sent to all tasks as a table of 64 bits a row: half a million rows
    at most, however many values there are.  More values let more other rows
    pass, but a listed one is never left out.  Follow it with an inner join: Spark moves a semi-join
    ahead of it.
    """
    return _marked(rows, column, listed, key, bits, "inner").where("__marked").drop("__marked")


def without_listed(rows: DataFrame, column: str, listed: DataFrame, bits: int = 1 << 25) -> DataFrame:
    """The ``rows`` whose ``column`` is not among the values of the same column in ``listed``; NULL is never listed.

    The result of an anti-join, for wide rows of which most stay: only those
    that the map of :func:`only_listed` cannot tell from listed ones are shuffled.
    """
    known = listed.select(column).distinct()
    clear = _marked(rows, column, known, column, bits, "left").where("not __marked").select(rows.columns)
    # an outer join, as Spark moves an anti-join ahead of the filter
    doubtful = only_listed(rows, column, known, column, bits).join(known.withColumn("__listed", F.lit(True)), column, "left")
    return clear.union(doubtful.where("__listed is null").select(rows.columns))
