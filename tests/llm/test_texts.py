"""Operators on texts, compared with plain versions of the same rules on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import near_texts
from shoplens.llm.bpe import decoded_text, encoded_arrays, read_vocabulary, round_trip, token_ids
from shoplens.llm.boosted_trees import fit_trees, tree_scores
from shoplens.llm.language import learn_languages, predicted_language
from shoplens.llm.line_dedup import apply_line_bitmaps, repeated_line_bitmaps
from shoplens.llm.mixing import learn_topics, mixed_documents, packed_shares, rake, topic_of
from shoplens.llm.quality import COUNTS, judge_documents, text_counts
from shoplens.llm.training_order import permuted, read_training_order, write_training_order

WORD = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
ODD = [None, "", " \n\t", "One", "one two THREE", "one two three", "É é \x0b x y", "a" * 50_000, "x y " * 5_000]


def texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Made-up texts with copies, near copies, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    words = [a + b for a in "bcdfgl" for b in ("a", "en", "Or", "ü")]
    passage = "this long line stands in very many documents of the set"
    out = []
    for _ in range(120):
        own = rng.choices(words, k=rng.choice([3, 8, 30, 120]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            near = list(own)
            for _ in range(rng.choice([0, 0, 1, 3])):
                near[rng.randrange(len(near))] = rng.choice(words)
            lines = [" ".join(near[i : i + 15]) for i in range(0, len(near), 15)]
            if rng.random() < 0.3:
                lines.insert(rng.randrange(len(lines) + 1), f"  {passage.title() if rng.random() < 0.3 else passage} ")
            out.append("\n".join(lines))
    return [*enumerate([*out, *ODD], start=100), (None, out[0]), (None, "words without any id here"), (100, out[0])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(3), "doc_id long, text string").withColumn("id", F.lit("x")).repartition(5)


@pytest.mark.parametrize("part_sets", [1000, 4])
def test_near_texts_equal_all_pairs(spark, docs, monkeypatch, part_sets):
    monkeypatch.setattr(near_texts, "PART_SETS", part_sets)
    rows = texts(3)
    sets = []
    for _, text in rows:
        w = re.findall(WORD, (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (key, _), g in zip(rows, group):
        least[g] = min((k for k in (key, least.get(g)) if k is not None), default=None)
    want = collections.Counter((key, len(s), least[g]) for (key, _), s, g in zip(rows, sets, group))
    got = near_texts.near_text_groups(docs, words=3, percent=80).collect()
    assert collections.Counter(map(tuple, got)) == want


def test_shingles_are_shuffled_once(docs):
    shingles = docs.selectExpr("doc_id AS set_key", "2 AS n_shingles", "explode(array(length(text), 1)) AS shingle")
    plan = near_texts._sharing(shingles, F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(shingle", plan)) == 1


def test_tasks_take_one_python_worker(spark, docs):
    """Spark gives each Python step of a task a worker of its own, and all of them hold memory at once."""
    sets = spark.createDataFrame([(5, bytes(range(24)))], "set_key long, shingles binary")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    mixed = mixed_documents(docs.withColumns({"lang": F.lit("en"), "source": F.lit("s")}))
    for df in (near_texts._single_shingles(sets), judge_documents(docs, labels).where("judged.kept").drop("judged"), mixed.where("mix.drawn")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall("ArrowEvalPython", plan)) == 1
    want = [(5, 3, int.from_bytes(bytes(range(i, i + 8)), "little")) for i in (0, 8, 16)]
    assert [tuple(r) for r in near_texts._single_shingles(sets).collect()] == want


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert near_texts.near_text_groups(none).count() == 0
    assert apply_line_bitmaps(none, repeated_line_bitmaps(none)).count() == 0
    assert mixed_documents(none.withColumns({"lang": F.lit("en"), "source": F.lit("s")})).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_documents(none, labels).count() == 0


def test_repeated_lines(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = collections.defaultdict(set)
    for i, text in texts(3):
        for line in (text or "").split("\n") if i is not None else []:
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    want = collections.Counter()
    for i, text in texts(3):
        lines = (text or "").split("\n")
        keep = [x for x in lines if i is None or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i, None if text is None else "\n".join(keep), len(lines) - len(keep)] += 1
    assert any(n for _, _, n in want)
    got = apply_line_bitmaps(docs, repeated_line_bitmaps(docs, min_chars=20)).select("doc_id", "text", "n_dropped").collect()
    assert collections.Counter(map(tuple, got)) == want


def test_counts(docs):
    for row in docs.select("text", text_counts("text").alias("c")).collect():
        text = row.text or ""
        w = re.findall(WORD, text)
        runs = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {i + k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row.c[c] for c in COUNTS) == want


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.1 * rng.normal(size=3000) > 0.6).astype(float)
    trees = fit_trees(x[:2000], y[:2000], np.array([1, -1, 0]))
    assert ((tree_scores(trees, x[2000:]) > 0.5) == y[2000:]).mean() > 0.85
    line = np.full((200, 3), 0.5)
    line[:, 0] = np.linspace(0, 1, 200)
    assert (np.diff(tree_scores(trees, line)) >= -1e-12).all()
    line = np.full((200, 3), 0.5)
    line[:, 1] = np.linspace(0, 1, 200)
    assert (np.diff(tree_scores(trees, line)) <= 1e-12).all()
    assert (tree_scores(fit_trees(x, np.zeros(3000), np.zeros(3)), x) < 0.5).all()


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, vocabulary = Tokenizer.from_file(path), read_vocabulary(path)
    odd = ["aaaaaaa aaaa aaa", "a<|endoftext|>b<|startoftext|>", "ΣΑΣ ΟΔΟΣ İ ẞ", "é I'LL 12½ 漢字 🙂👩‍👧", "x y z\x1cq\u0085", "ab" * 3000]
    rows = texts(5) + list(enumerate(odd))
    frame = spark.createDataFrame(rows, "doc_id long, text string").select("text", token_ids(vocabulary, block_bytes=2000).alias("token_ids"))
    for row in frame.select("*", decoded_text(vocabulary).alias("decoded"), round_trip(vocabulary).alias("trip")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.trip == (row.token_ids, row.decoded)
    column = pa.array([text for _, text in rows] * 2)
    forgetful = encoded_arrays([column], vocabulary, block_bytes=500, known_words=100)
    assert [ids for block in forgetful for ids in block.to_pylist()] == [library.encode(t or "", add_special_tokens=False).ids for t in column.to_pylist()]


def test_languages_held_out(spark):
    """Three made-up languages, told apart by their syllables."""
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "un", "ge", "ein"], "cc": ["ção", "el", "os", "que"]}
    rows = []
    for i in range(600):
        lang = rng.choice(list(syllables))
        rows.append((i, " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(25)), lang if i % 11 else None))
    known = spark.createDataFrame(rows[:400], "id long, text string, lang string")
    odd = [(1000, None, None), (1001, "12 345 !?", None), (1002, "", None)]
    new = spark.createDataFrame(rows[400:] + odd, "id long, text string, lang string")
    found = new.select("id", "lang", predicted_language(learn_languages(known)).alias("found")).collect()
    assert {r.found.lang for r in found if r.id >= 1000} == {"und"}
    told = [r for r in found if r.id < 1000 and r.lang]
    assert sum(r.found.lang == r.lang for r in told) >= 0.98 * len(told)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_rare_languages_are_learned(spark):
    """Made-up texts: 5 of 6,000 are in a language of their own."""
    rows = [(i, f"the river and the {'boat' if i % 2 else 'road'} of the town", "en") for i in range(5995)]
    rows += [(10_000 + i, "żółw łąka źdźbło gęś ćma", "pl") for i in range(5)]
    known = spark.createDataFrame(rows, "id long, text string, lang string")
    model = learn_languages(known)
    assert model.languages == ["en", "pl"]
    found = known.where("id >= 5990").select("lang", predicted_language(model)["lang"].alias("found")).collect()
    assert len(found) == 10 and all(r.lang == r.found for r in found)


def test_mix_follows_its_targets(spark):
    rows = [(i, "some words of a text " * 5, "big" if i % 10 else "small", "en" if i % 3 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixed_documents(docs, keep=0.4, evenness=0.5).select("*", "mix.*").toPandas()
    assert len(mixed) == 4000
    wanted = np.array([0.9**0.5, 0.1**0.5]) / (0.9**0.5 + 0.1**0.5) * 0.4
    for part in ("probability", "drawn"):
        got = (mixed[part] * 1.0).groupby(mixed["source"]).sum()[["big", "small"]] / 4000
        assert np.allclose(got, wanted, atol=0.03)


def test_rare_topics_and_languages_count(spark):
    """Made-up texts: 6 of 9,000 have a topic of their own, and 24 a language of their own with two common topics."""
    common = {"en": ["river boat water fish", "engine wheel road car"], "xx": ["rivo boto akvo fiso", "motoro rado vojo auto"]}
    rows = [(i, f"the and of {common['en'][i % 2]}", "en") for i in range(8970)]
    rows += [(10_000 + i, "the and of violin opera sonata tenor", "en") for i in range(6)]
    rows += [(20_000 + i, f"la kaj de {common['xx'][i % 2]}", "xx") for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("s"))
    words = docs.select("lang", packed_shares().alias("own")).select("lang", "own.*").repartition(3)
    topics = learn_topics(words)
    assert set(topics.usual) == {"", "en", "xx"}
    found = docs.select("lang", "text", packed_shares()["shares"].alias("shares")).select("lang", "text", topic_of(topics).alias("topic")).distinct().collect()
    assert len(found) == 5 and len({r.topic for r in found if r.lang == "en"}) == 3
    assert len({r.topic for r in found if r.lang == "xx"}) == 2
    again = learn_topics(words.repartition(7))
    assert (again.centres == topics.centres).all()


def test_probabilities_meet_their_targets(spark):
    tokens = {("a", "x"): 1000.0, ("b", "x"): 600.0, ("c", "y"): 500.0, ("a", "y"): 36.0, ("b", "y"): 36.0, ("c", "x"): 36.0}
    cells = spark.createDataFrame([(*key, n) for key, n in tokens.items()], "source string, lang string, tokens double").coalesce(1)
    wanted = {"source": {"a": 471.565, "b": 335.127, "c": 297.307}, "lang": {"x": 746.343, "y": 357.657}}
    targets = {column: spark.createDataFrame(list(sums.items()), f"{column} string, tokens double").coalesce(1) for column, sums in wanted.items()}
    got = rake(cells, targets).toPandas()
    for column, sums in wanted.items():
        drawn = (got["tokens"] * got["probability"]).groupby(got[column]).sum()
        assert np.allclose([drawn[value] for value in sums], list(sums.values()), rtol=0.002)


def test_training_order(spark, tmp_path):
    for n in (1, 2, 5, 1000, 4097):
        assert sorted(permuted(np.arange(n), n, 3)) == list(range(n))
    rows = [(list(range(i % 50)),) for i in range(300)] + [(None,), ([],)]
    tokens = spark.createDataFrame(rows, "token_ids array<int>").repartition(4)
    written = write_training_order(tokens, str(tmp_path), end_id=60_000, length=16, shard_sequences=10).toPandas()
    written = written.set_index("slot").sort_index()
    read = list(read_training_order(str(tmp_path), 0, 16, 10))
    assert list(written.index) == list(range(len(read)))
    assert [hashlib.sha256(r.tobytes()).hexdigest() for r in read] == list(written["sha256"])
    assert written["n_tokens"].sum() == sum(len(r[0]) + 1 for r in rows if r[0] is not None)
    later = list(read_training_order(str(tmp_path), 23, 16, 10))
    assert len(later) == len(read) - 23 and (later[0] == read[23]).all()
