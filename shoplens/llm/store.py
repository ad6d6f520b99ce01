"""Columns beside those of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept_names(columns: list[str], new: list[str]) -> dict[str, str]:
    """The names of a table's ``columns`` once ``new`` ones are added to it.

    A column whose name is taken by a new one goes on as ``<name>_1``, or the next
    number that is free; upper and lower case are the same.
    """
    taken = {c.lower() for c in [*columns, *new]}
    names = {}
    for column in columns:
        names[column], number = column, 0
        while names[column].lower() in {n.lower() for n in new} or number and names[column].lower() in taken:
            number += 1
            names[column] = f"{column}_{number}"
        taken.add(names[column].lower())
    return names


def beside(df: DataFrame, *new: str) -> DataFrame:
    """``df`` with its columns renamed so that ``new`` ones can be added (:func:`kept_names`)."""
    return df.select(*[F.col(f"`{c}`").alias(name) for c, name in kept_names(df.columns, [*new]).items()])


def without(df: DataFrame, columns: list[str], *new: str) -> DataFrame:
    """The ``columns`` that a table had before ``new`` ones were added, under their own names."""
    return df.select(*[F.col(f"`{name}`").alias(c) for c, name in kept_names(columns, [*new]).items()])
