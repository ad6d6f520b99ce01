"""Headed CSV sink and source with a declared schema.

Writing quotes every field and doubles inner quotes, and keeps leading and
trailing spaces; reading uses the declared schema (no inference pass) and
``multiLine`` so quoted line breaks survive.  A dataset is a folder of part
files, each with its own header: the write runs in parallel, and since a
multi-line CSV file cannot be split, the part files are also what lets the
read run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import MISSING_TOKENS
from shoplens.operators.cleaning import infer_types

_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a headed, fully quoted CSV dataset at ``path``."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV dataset with a declared schema; quoted line breaks,
    commas and doubled quotes are kept inside their field."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def csv_scan(
    spark: SparkSession,
    path: str,
    na_values: list[str] | None = None,
    infer: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Load a headed CSV the way a type-inferring data-frame reader does.

    Every field is read as text (column names from the header), fields equal
    to one of ``na_values`` become NULL, and with ``infer`` each column is
    cast to 'bigint', 'double' or left as text by one aggregate over its
    values (:func:`shoplens.operators.cleaning.infer_types`).  The inferred
    types are one small row per column; casts use ``try_cast`` so an
    unexpected value gives NULL instead of failing the job.
    """
    tokens = MISSING_TOKENS if na_values is None else list(na_values)
    options = dict(_READ_OPTIONS, multiLine="true" if multi_line else "false")
    options.pop("mode")
    text = spark.read.options(**options).csv(path)
    text = text.select([F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in text.columns])
    if not infer:
        return text
    kinds = {r.column_name: r.inferred_type for r in infer_types(text).collect()}
    return text.select(
        [F.col(c).try_cast(kinds[c]).alias(c) if kinds[c] != "string" else F.col(c) for c in text.columns]
    )
