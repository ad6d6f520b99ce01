"""Cleaning operators on random text rows: dropping missing rows is
idempotent and leaves nothing missing; de-duplication keeps the first line
of each group exactly as pandas does."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.functions.text import MISSING_TOKENS
from shoplens.operators import cleaning as C

cell = st.one_of(st.none(), st.sampled_from(MISSING_TOKENS[:6] + ["a", "A", " a", "b", "1.5", "-"]))
rows = st.lists(st.tuples(cell, cell, cell), min_size=0, max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_cleaning_properties(spark, data):
    numbered = [(i + 2, *r) for i, r in enumerate(data)]
    df = spark.createDataFrame(numbered, "line_no bigint, x string, y string, z string")
    once = C.drop_missing(df)
    twice = C.drop_missing(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert all(r.missing_count == 0 for r in C.profile_missing(once).collect())

    frame = pd.DataFrame(numbered, columns=["line_no", "x", "y", "z"])
    want = set(frame.sort_values("line_no").drop_duplicates(subset=["x", "y", "z"], keep="first")["line_no"])
    got = {r.line_no for r in C.drop_duplicates(df, "line_no").collect()}
    assert got == want
