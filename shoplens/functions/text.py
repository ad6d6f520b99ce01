"""Column expressions for text fields: missing-value tokens, numeric
patterns, trimming and the case- and accent-insensitive email key.

All but ``fold_key`` are built-in Spark expressions and run inside
whole-stage code generation.  ``fold_key`` needs Unicode case folding and
canonical decomposition, which Spark SQL lacks, so it sends only the
non-ASCII values through a vectorised pandas UDF; ASCII values are folded
by ``lower`` on the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text tokens that a pandas-style CSV reader treats as a missing value by
# default; a field equal to one of them (exactly, no trimming) is missing.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "-NaN", "-nan", "#N/A",
    "#N/A N/A", "#NA", "<NA>", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# An optional sign, digits, and an optional fraction of digits (\z: a
# trailing line break does not count as the end).
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An optional sign followed by digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def col_of(c: str | Column) -> Column:
    """A column from a column name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL, or exactly one of the missing tokens; never NULL itself."""
    c = col_of(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    """The value, or NULL when it is one of the missing tokens."""
    c = col_of(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def parse_decimal_text(c: str | Column) -> Column:
    """Text to double when, trimmed of spaces, it is a plain decimal number.

    Anything else ('1,299', 'free', a missing token, NULL) gives NULL, so a
    bad value never aborts the job under ANSI mode.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(T.DoubleType()))


def comparable_decimal(c: str | Column) -> Column:
    """Text to decimal(38,18) under the rule of :func:`parse_decimal_text`, for exact comparison with prices.

    Numbers too long for that type keep their order to every decimal(20,17): those of 20 digits
    or more before the point become the largest or smallest of the type, and digits beyond
    the 17th after it only leave a trace in the 18th.
    """
    t = F.trim(col_of(c))
    cut = F.regexp_replace(t, r"(?<head>\.[0-9]{17})[0-9]*[1-9][0-9]*$", "${head}1")
    cut = F.regexp_replace(cut, r"^(?<sign>[+-]?)0*[1-9][0-9]{19,}", "${sign}" + "9" * 20)
    return F.when(t.rlike(DECIMAL_PATTERN), cut.try_cast(T.DecimalType(38, 18)))


# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def _make_fold_udf():
    """Build the fold-key pandas UDF.

    The function is created in a closure and imports only the standard
    library, so it is shipped to the executors by value: they need no copy
    of this package to run it.
    """

    def fold_series(values: pd.Series) -> pd.Series:
        import unicodedata

        def fold(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text.casefold())
            return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))

        return values.map(lambda v: None if v is None else fold(v))

    return F.pandas_udf(fold_series, T.StringType())


_fold_udf = _make_fold_udf()


def is_ascii(c: str | Column) -> Column:
    """TRUE when every character is ASCII."""
    return col_of(c).rlike(r"^[\x00-\x7F]*\z")


def fold_key_ascii(c: str | Column) -> Column:
    """The fold key of an ASCII value: plain lower case."""
    return F.lower(col_of(c))


def fold_key_any(c: str | Column) -> Column:
    """The fold key of any value: full case folding, accents removed."""
    return _fold_udf(col_of(c))


def with_fold_key(df: DataFrame, column: str, key: str = "fold_key") -> DataFrame:
    """Add ``key``: ``column`` case-folded with accents (combining marks) removed.

    ASCII rows take the JVM path; only the (rare) non-ASCII rows cross to
    Python, in Arrow batches.  NULL stays NULL.
    """
    ascii_rows = df.where(F.col(column).isNull() | is_ascii(column)).withColumn(
        key, fold_key_ascii(column)
    )
    other_rows = df.where(F.col(column).isNotNull() & ~is_ascii(column)).withColumn(
        key, fold_key_any(column)
    )
    return ascii_rows.unionByName(other_rows)
