"""Secrets, personal data and near vectors, compared with plain versions of the same rules.

All credentials, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shoplens.llm import near_vectors
from shoplens.llm.personal_data import personal_data_in
from shoplens.llm.secrets import scan_versions, secrets_in

SECRETS = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(m) -> str:
    return re.sub("[^0-9]", "", m[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
}


@pytest.mark.parametrize(
    "find,rules,pieces",
    [
        (secrets_in, SECRETS, ["token", "=", ":", '"', " ", "secret", "ab", "AKIA", "ABCDEFGH12", "deadbeef0", "PassWord", "api_key", ".", "ſecret"]),
        (personal_data_in, PERSONAL, ["a", "@", ".", "1", "25", "+", " ", "-", "(", "b.c", "x@y.z", "0", "300", "٣", "4111 1111 1111 1111"]),
    ],
)
def test_plain_patterns(find, rules, pieces):
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        want = {(kind, *m.span()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m)}
        assert {s[:3] for s in find(text) if s[3]} == want, text


@pytest.mark.parametrize(
    "text,kind,source",
    [
        ("write to jo.do [at] example [dot] com now", "email", "jo.do [at] example [dot] com"),
        ("ask jo at mail dot example dot org!", "email", "jo at mail dot example dot org"),
        ("ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ", "email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("to jо@exаmple.com", "email", "jо@exаmple.com"),
        ("call plus four nine three oh one two three four five six", "phone", "plus four nine three oh one two three four five six"),
        ("card ４１１１ １１１１ １１１１ １１１１", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("at one nine two dot one six eight dot one dot one now", "ip", "one nine two dot one six eight dot one dot one"),
        ("host 192 dot one 6 eight [dot] 1 dot one", "ip", "192 dot one 6 eight [dot] 1 dot one"),
        ("host one nine two.one six eight.one.one", "ip", "one nine two.one six eight.one.one"),
        ("call +1 415 555 oh one two three", "phone", "+1 415 555 oh one two three"),
        ("call +1 415 555 two two two two", "phone", "+1 415 555 two two two two"),
        ("plus one (four one five) five five five oh one two three", "phone", "plus one (four one five) five five five oh one two three"),
        ("card 4111 1111 1111 one one one one", "card", "4111 1111 1111 one one one one"),
        ("card four.one.one.one.one.one.one.one.one.one.one.one.one.one.one.one", "card", "four.one.one.one.one.one.one.one.one.one.one.one.one.one.one.one"),
        ("ask jane at firma dot se", "email", "jane at firma dot se"),
        ("ask jane at mail dot firma dot dev today", "email", "jane at mail dot firma dot dev"),
    ],
)
def test_disguises(text, kind, source):
    start = text.index(source)
    assert personal_data_in(text) == [(kind, start, start + len(source), False)]


def test_spelled_addresses_in_a_list():
    text = "one dot one dot one dot one, two dot two dot two dot two. One more"
    assert personal_data_in(text) == [("ip", 0, 27, False), ("ip", 29, 56, False)]


def test_ordinary_text_and_long_runs():
    for text in ("look at the dot on the map", "one two three", "one of 20 at two. One more", "jo at the dot matrixx", "one 2 " * 30_000, "1 " * 100_000, "one" + " " * 200_000, "Было в 2020", "", "7" * 200_000, "a" * 200_000, "+" * 100_000):
        assert personal_data_in(text) == []


def test_long_password_in_an_address():
    """The token is made up for the test."""
    login = "aws:" + "Zx9-" * 200
    text = f"index https://{login}@packages.example/simple"
    assert ("url_password", 14, 14 + len(login), False) in secrets_in(text)
    assert secrets_in("://" + "y" * 200_000 + ":" + "z" * 200_000) == []


def test_ledger_scans_new_texts_only(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = [("a", "password=abcdef1", 1), ("b", "password=abcdef1", 2), ("c", None, 3)]
    columns = "path string, text string, version int"
    found = scan_versions(spark.createDataFrame(first, columns), ledger).collect()
    assert {(r.path, r.version, len(r.secrets)) for r in found} == {("a", 1, 1), ("b", 2, 1), ("c", 3, 0)}
    assert spark.read.parquet(ledger).count() == 2
    found = scan_versions(spark.createDataFrame([*first, ("a", "nothing", 4)], columns), ledger).collect()
    assert len(found) == 4 and spark.read.parquet(ledger).count() == 3


@pytest.mark.parametrize("tile_rows", [4096, 30])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    rows = [(i, (centres[i % 40] * rng.uniform(0.1, 9) + rng.normal(size=12) * rng.choice([0, 0.2, 0.5])).tolist()) for i in range(300)]
    rows += [(300, None), (301, []), (302, [0.0] * 12), (303, [1.0, None]), (304, [float("nan")] * 12), (305, [float("inf")]), (306, [1e300] * 12), (307, [1e-300] * 12), (7, rows[7][1])]
    usable = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([rows[i][1] for i in usable])
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    ids = np.array([rows[i][0] for i in usable])
    least = ids.copy()
    for _ in range(len(ids)):
        least = np.array([least[row].min() for row in linked])
    want = sorted([*zip(ids.tolist(), (linked.sum(axis=1) - 1).tolist(), least.tolist()), *((r[0], 0, r[0]) for i, r in enumerate(rows) if i not in usable)])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_vectors.near_vector_groups(frame).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near_vectors.near_vector_groups(frame.where("false")).count() == 0
