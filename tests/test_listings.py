"""Listing export jobs: their SQL statements, CSV round trips, a brute-force
near-duplicate check and small hand-built edge cases."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from shop_data import assert_same_rows, data_dir, rows_of, schema_of

from shoplens.functions.text import MISSING_TOKENS, WHITE_SPACE, strip_whitespace
from shoplens.operators import cleaning as C
from shoplens.plans import listings as L

TEXT = [(c, "string") for c in L._TEXT_COLUMNS]
RAW = [("line_no", "bigint")] + TEXT
CLEAN = [("line_no", "bigint")] + [(c, "double" if c == "final_price" else "string") for c in L._TEXT_COLUMNS] + [
    ("quantity", "int"), ("total_amount", "double")]

CASES = {
    "listing_csv_scan": (L.listing_csv_scan, L.LISTING_CSV_SCAN_SQL, RAW, False),
    "listing_csv_cleaning": (L.listing_csv_cleaning, L.LISTING_CSV_CLEANING_SQL, CLEAN, False),
    "listing_shape": (L.listing_shape, L.LISTING_SHAPE_SQL, [("n_rows", "bigint"), ("n_columns", "int")], False),
    "listing_missing_counts": (L.listing_missing_counts, L.LISTING_MISSING_COUNTS_SQL,
                               [("column_name", "string"), ("missing_count", "bigint")], False),
    "listing_type_inference": (L.listing_type_inference, L.LISTING_TYPE_INFERENCE_SQL,
                               [("column_name", "string"), ("inferred_type", "string"), ("n_values", "bigint")], False),
    "listing_drop_missing": (L.listing_drop_missing, L.LISTING_DROP_MISSING_SQL, RAW, False),
    "listing_drop_duplicates": (L.listing_drop_duplicates, L.LISTING_DROP_DUPLICATES_SQL, RAW, False),
    "listing_unit_quantity": (L.listing_unit_quantity, L.LISTING_UNIT_QUANTITY_SQL,
                              [("line_no", "bigint"), ("final_price", "string"), ("quantity", "int")], False),
    "listing_total_amount": (L.listing_total_amount, L.LISTING_TOTAL_AMOUNT_SQL,
                             [("line_no", "bigint"), ("price", "double"), ("quantity", "int"),
                              ("total_amount", "double")], False),
    "listing_brand_price_stats": (L.listing_brand_price_stats, L.LISTING_BRAND_PRICE_STATS_SQL,
                                  [("brand", "string"), ("n_lines", "bigint"), ("min_price", "double"),
                                   ("max_price", "double"), ("avg_price", "double")], False),
    "listing_category_discounts": (L.listing_category_discounts, L.LISTING_CATEGORY_DISCOUNTS_SQL,
                                   [("category", "string"), ("n_lines", "bigint"), ("n_priced", "bigint"),
                                    ("n_discounted", "bigint"), ("avg_discount_pct", "double")], False),
    "listing_first_rows": (L.listing_first_rows, L.LISTING_FIRST_ROWS_SQL, RAW, True),
    "listing_last_rows": (L.listing_last_rows, L.LISTING_LAST_ROWS_SQL, RAW, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_listing_job_matches_sql(spark, name, folder):
    fn, sql, schema, ordered = CASES[name]
    d = data_dir(folder)
    df = fn(spark, d)
    assert schema_of(df) == schema
    assert_same_rows(df, d, sql, ordered=ordered)


def test_schema_rows(spark, sf0001):
    got = rows_of(L.listing_schema(spark, sf0001))
    assert got == [(i + 1, n, t) for i, (n, t) in enumerate(RAW)]


def _norm(v):
    if v is None:
        return None
    t = v.strip(WHITE_SPACE).lower()
    return None if t in {token.lower() for token in MISSING_TOKENS} else t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_brute_force(spark, folder):
    d = data_dir(folder)
    rows = spark.read.parquet(f"{d}/product_listings.parquet").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(_norm(r[c]) for c in L._TEXT_COLUMNS)].append(r)
    want = sorted(
        (min(x.line_no for x in g), len(g), len({tuple(x[c] for c in L._TEXT_COLUMNS) for x in g}))
        for g in groups.values() if len(g) >= 2
    )
    got = sorted(rows_of(L.listing_near_duplicates(spark, d)))
    assert got == want
    assert len(got) > 0


def test_cleaning_is_idempotent_and_complete(spark, sf001):
    raw = L.listings(spark, sf001)
    once = L.clean_listings(raw)
    assert all(r.missing_count == 0 for r in C.profile_missing(once).collect())
    again = C.drop_duplicates(C.drop_missing(once), "line_no")
    assert sorted(rows_of(again)) == sorted(rows_of(once))


def test_profile_report(spark, odd):
    report = L.listing_profile_report(spark, odd)
    assert schema_of(report) == [("stage", "string"), ("position", "int"), ("column_name", "string"),
                                 ("data_type", "string"), ("missing_count", "bigint"), ("n_rows", "bigint"),
                                 ("n_columns", "int")]
    rows = report.collect()
    raw = [r for r in rows if r.stage == "raw"]
    clean = [r for r in rows if r.stage == "clean"]
    assert len(raw) == 11 and len(clean) == 13
    assert all(r.missing_count == 0 for r in clean)
    missing = {r.column_name: r.missing_count for r in L.listing_missing_counts(spark, odd).collect()}
    assert {r.column_name: r.missing_count for r in raw} == missing
    assert {r.n_rows for r in clean} == {L.clean_listings(L.listings(spark, odd)).count()}


def test_csv_round_trip_edge_values(spark, tmp_path):
    # Made-up listing lines with hard CSV content.
    rows = [
        (1, "1", 'say "hi", ok', "B", "c", "1", " 1299.00 ", "INR", "NA", " NA", "-"),
        (2, "2.0", "two\nlines\r\nhere", "b", "c", "1", "1,299", "INR", "4", "5", "s"),
        (3, "3", "ü é ß  ", "", None, "1", "free", "INR", "n/a", "None", "x"),
    ]
    df = spark.createDataFrame(rows, L.LISTINGS)
    from shoplens.sources.csv import read_csv, write_csv

    write_csv(df, str(tmp_path / "csv"))
    back = C.nulls_for_missing_tokens(read_csv(spark, str(tmp_path / "csv"), L.LISTINGS))
    want = [tuple(None if (v in MISSING_TOKENS and isinstance(v, str)) else v for v in r) for r in rows]
    assert sorted(rows_of(back)) == sorted(want)


def test_type_inference_rules(spark):
    df = spark.createDataFrame(
        [("1", "1.5", "1,299", None, "+7"), ("-2", "3", "x", "NA", "8"), ("NA", "", "5", "", "9\n")],
        "a string, b string, c string, d string, e string",
    )
    got = {r.column_name: (r.inferred_type, r.n_values) for r in C.infer_types(df).collect()}
    assert got == {"a": ("bigint", 2), "b": ("double", 2), "c": ("string", 3), "d": ("double", 0), "e": ("string", 3)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_and_duplicates_agree_with_pandas(spark, folder):
    import numpy as np
    import pandas as pd

    d = data_dir(folder)
    frame = pd.read_parquet(f"{d}/product_listings.parquet")
    as_nan = frame.replace({c: {t: np.nan for t in MISSING_TOKENS} for c in L._TEXT_COLUMNS})
    want_missing = set(as_nan.dropna(how="any")["line_no"])
    got_missing = {r.line_no for r in L.listing_drop_missing(spark, d).select("line_no").collect()}
    assert got_missing == want_missing
    ordered = frame.sort_values("line_no")
    want_dups = set(ordered.drop_duplicates(subset=L._TEXT_COLUMNS, keep="first")["line_no"])
    got_dups = {r.line_no for r in L.listing_drop_duplicates(spark, d).select("line_no").collect()}
    assert got_dups == want_dups


def _clean_in_python(rows):
    """The cleaning rules written out in plain Python, for comparison."""
    text = L._TEXT_COLUMNS
    kept = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        if r["line_no"] is None or any(r[c] is None or r[c] in MISSING_TOKENS for c in text):
            continue
        kept.setdefault(tuple(r[c] for c in text), r)
    out = []
    for r in kept.values():
        price = r["final_price"].strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", price):
            out.append(dict(r, final_price=float(price), quantity=1, total_amount=float(price)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_report_brute_force(spark, folder):
    d = data_dir(folder)
    raw = [r.asDict() for r in spark.read.parquet(f"{d}/product_listings.parquet").collect()]
    clean = _clean_in_python(raw)

    def missing(rows, column):
        return sum(
            1 for r in rows
            if r[column] is None or (isinstance(r[column], str) and r[column] in MISSING_TOKENS)
            or (isinstance(r[column], float) and r[column] != r[column])
        )

    want = set()
    for stage, rows, schema in (("raw", raw, RAW), ("clean", clean, CLEAN)):
        for i, (name, kind) in enumerate(schema):
            want.add((stage, i + 1, name, kind, missing(rows, name), len(rows), len(schema)))
    got = set(rows_of(L.listing_profile_report(spark, d)))
    assert got == want


def test_strip_whitespace(spark):
    values = ["　 a b\x1c", "\t\nx ", "\x1cx", "plain", "", None, "\u2029 \u1680"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_whitespace("v")).collect()]
    assert got == ["a b\x1c", "x", "\x1cx", "plain", "", None, ""]


def test_near_duplicates_of_odd_fields(spark):
    """Made-up lines: missing values in any case are one, U+001C is no white space, and borders between fields count."""
    groups = [["NA", "na", " Na\u3000", None, "", "NONE", "none"], ["x", " X"], ["\x1cx"], ["İ", "i̇"]]
    rows = [(v, "b") for group in groups for v in group] + [("ab", "c"), ("a", "bc"), ("a", "bc")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_no long, a string, b string").repartition(3)
    got = sorted(rows_of(C.near_duplicate_groups(df, "line_no")))
    assert got == [(0, 7, 7), (7, 2, 2), (10, 2, 2), (13, 2, 1)]
