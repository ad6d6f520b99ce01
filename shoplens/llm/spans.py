"""Marked stretches of a text: kind, start and end in characters, end exclusive."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"

Span = tuple[str, int, int, bool]


def found_spans(find: Callable[[str], list[Span]], kinds: list[str], text: str) -> Column:
    """The spans that ``find`` gives for each whole text, by start and then in the order of ``kinds``.

    ``base`` is true for spans of the plain patterns.  NULL and empty texts have none.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows: list[Span] = []
        ends = [0]
        for text in texts:
            rows += sorted(find(text.as_py() or ""), key=lambda s: (s[1], kinds.index(s[0]), s[2]))
            ends.append(len(rows))
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.string(), pa.int32(), pa.int32(), pa.bool_()]
        parts = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["kind", "start", "end", "base"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)

    return spans(text)


def base_spans(spans: str) -> Column:
    return F.filter(spans, lambda s: s["base"])


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of the plain patterns are of one kind."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def written(spans: Column | str) -> Column:
    """Spans as one string of kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
