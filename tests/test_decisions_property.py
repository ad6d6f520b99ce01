"""The ordered all-or-nothing decision engine against a one-at-a-time replay
on random small instances: shared keys, units failing on their own, and
stock moves on a product with tight stock and one with unknown stock."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import changes as X

_run = itertools.count()

unit_strategy = st.tuples(
    st.sampled_from([True, True, True, False]),
    st.lists(st.sampled_from(["a", "b", "c"]), max_size=2),
    st.dictionaries(st.sampled_from([1, 2]), st.integers(-3, 3), max_size=2),
)


def replay(units, stock0):
    taken, stock, out = set(), dict(stock0), {}
    for seq, (ok, keys, moves) in enumerate(units, start=1):
        good = ok and not any(k in taken for k in keys)
        for p, c in moves.items():
            if stock.get(p) is not None and stock[p] + c < 0:
                good = False
        if good:
            taken.update(keys)
            for p, c in moves.items():
                if stock.get(p) is not None:
                    stock[p] += c
        out[seq] = good
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(units=st.lists(unit_strategy, min_size=1, max_size=10), start_stock=st.integers(0, 3))
def test_engine_matches_replay(spark, tmp_path, units, start_stock):
    n = next(_run)
    unit_rows = [(i, i, ok) for i, (ok, _, _) in enumerate(units, start=1)]
    claim_rows = [(i, i, k) for i, (_, keys, _) in enumerate(units, start=1) for k in keys]
    move_rows = [(i, i, i // 3, p, c) for i, (_, _, moves) in enumerate(units, start=1) for p, c in moves.items()]
    units_df = spark.createDataFrame(unit_rows, "id bigint, seq bigint, ok boolean")
    claims = spark.createDataFrame(claim_rows, "id bigint, seq bigint, key string")
    moves = spark.createDataFrame(move_rows, "id bigint, seq bigint, bucket int, product_id bigint, change bigint")
    stock = spark.createDataFrame([(1, start_stock)], "product_id bigint, stock bigint")
    got = X.decide_in_order(spark, units_df, ["id"], [(claims, "key")], moves, stock, str(tmp_path / f"r{n}"))
    assert {r.id: r.applied for r in got.collect()} == replay(units, {1: start_stock, 2: None})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(-5, 5)), min_size=1, max_size=40),
       width=st.integers(1, 7))
def test_prior_sums_match_running_sum(spark, values, width):
    rows = [(k, seq // width, seq, v) for seq, (k, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "k bigint, bucket int, seq int, v bigint")
    got = {r.seq: r.prior_v for r in X.prior_sums(df, "k", "bucket", ["seq"], ["v"]).collect()}
    running, want = {}, {}
    for k, _, seq, v in rows:
        want[seq] = running.get(k, 0)
        running[k] = running.get(k, 0) + v
    assert got == want
