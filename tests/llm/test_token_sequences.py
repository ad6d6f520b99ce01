"""Packing, token alignment and spelling variants, compared with plain versions of their rules on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm.alignment import align_tokens, read_vocabularies, shared_cuts, token_alignment, token_groups
from shoplens.llm.packing import hilbert_keys, pack_documents, packed_sequences
from shoplens.llm.spelling import count_words, near_words, spelling_forms, spelling_variants

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "  ", "x ", "a  b   c \n d\n\n  e", "café au  lait  fort   x　 y", "it's <|endoftext|> </s> <s>", "▁under",
    "tab\t \t end\x1c \x0b.", "漢字\U0001f642 \U0001f469‍\U0001f467 naïve", "x" * 5_000, "some words of a text " * 2_000, " " * 1_500_000 + "after", "\n", "\0 null", "<0x41> ﬁn",
]


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["tokens", "The", "café", "über", "re-use", "123", "e.g.", "naïveté", "antidisestablishment", "don't", "\n", "(x)", "日本"]
    return ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", ""]) for _ in range(rng.choice([1, 5, 80]))) for _ in range(80)] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts(1)
    rows = [*enumerate(texts, 10), (10, texts[0]), (None, texts[1])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "tokens": F.lit(1)}).repartition(4)


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_hold_every_token_once(docs):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    library = Tokenizer.from_str(content)
    found = pack_documents(docs, content, end_id=1, length=256).toPandas()
    want = collections.Counter()
    for row in docs.collect():
        want[row.doc_id, tuple(library.encode(row.text or "", add_special_tokens=False).ids) + (1,)] += 1
    held = collections.Counter()
    for key, total in {(k, sum(map(len, ids))) for (k, *ids) in want}:
        own = found[(found["doc_id"].isna() if key is None else found["doc_id"] == key) & (found["doc_tokens"] == total)]
        copies = sum(n for (k, ids), n in want.items() if k == key and len(ids) == total)
        ids = b"".join(own.sort_values(["start", "length"])["tokens"]) if copies == 1 else None
        if ids is not None:
            held[key, tuple(np.frombuffer(ids, "<u4").tolist())] += 1
        assert own["length"].sum() == copies * total
    assert all(want[k] == 1 for k in held) and len(held) >= len(want) - 2
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        assert own["length"].sum() in {1 << k for k in range(9)}
    assert pack_documents(docs.where("false"), content, end_id=1).count() == 0


def test_neighbours_in_a_sequence_are_alike(spark):
    """Made-up texts in two languages that arrive mixed lie apart once they are packed."""
    words = ["the river and boat of town".split(), "der fluss und das boot am ort".split()]
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[i % 2], k=60))) for i in range(400)]
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), file.read(), end_id=1, length=1024).toPandas()
    mixed = found.groupby("sequence_id")["doc_id"].apply(lambda ids: len(set(ids % 2)) > 1)
    assert mixed.mean() < 0.2


def plain_alignment(text: str | None, a: Tokenizer, b: SentencePieceProcessor):
    """Groups and links of one text, token by token."""
    if not text:
        return [], []
    letters = {c: i for i, c in enumerate([*map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)])])}
    codes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [i for i in range(256) if i not in codes]
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(codes[letters[c]] if c in letters else hidden[ord(c) - 256] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], []
    groups, links, i, j, at, bt = [], [], 0, 0, 0, 0
    group = ([], [])
    while i < len(a_ids):
        links.append((a_ids[i], b_ids[j]))
        a_end, b_end = at + len(a_bytes[i]), bt + len(b_bytes[j])
        if a_end <= b_end:
            group[0].append(a_ids[i])
            i, at = i + 1, a_end
        if b_end <= a_end:
            group[1].append(b_ids[j])
            j, bt = j + 1, b_end
        if at == bt:
            groups.append(group)
            group = ([], [])
    return groups, links


def test_alignment_equals_a_walk_over_the_tokens(docs):
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    rows = [(r.doc_id, *plain_alignment(r.text, a, b)) for r in docs.collect()]
    counts = collections.Counter(link for _, _, links in rows for link in set(links))
    highest = collections.defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    want, written = collections.Counter(), collections.Counter()
    for key, groups, links in rows:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        sizes = [sum(len(g[k]) for g in groups) for k in (0, 1)]
        best = sum(counts[link] == highest[link[0]] for link in links)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        want[key, *sizes, len(groups), len(links), best, sum(map(counts.__getitem__, links)), digest] += 1
        written[key, text] += 1
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert collections.Counter(map(tuple, align_tokens(docs, *read_vocabularies()).select(columns).collect())) == want
    assert collections.Counter(map(tuple, docs.select("doc_id", token_groups(*read_vocabularies())).collect())) == written
    assert align_tokens(docs.where("false"), *read_vocabularies()).count() == 0


def test_shared_cuts_are_all_common_ends():
    rng = random.Random(3)
    for _ in range(200):
        end = rng.randint(1, 40)
        a, b = (sorted({end, *rng.choices(range(1, end + 1), k=rng.randint(0, 30))}) for _ in range(2))
        found = shared_cuts(np.array(a), np.array(b))
        assert list(map(tuple, found)) == [(a.index(x) + 1, b.index(x) + 1) for x in a if x in b]


def near(x: str, y: str) -> bool:
    if len(x) < len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(p != q for p, q in zip(x, y)) == 1
    return any(x[:i] + x[i + 1 :] == y for i in range(len(x)))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)} | {"x" * 300, "x" * 299}
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    assert sorted(map(tuple, near_words(frame).collect())) == sorted((x, y) for x in words for y in words if x != y and near(x, y))


def test_spelling_forms(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["Letters", "letter", "lettor", "écrire", "Écrire", "ecrire", "short", "wandering"], [800, 50, 6, 60, 3, 4, 50, 9], k=60)) for _ in range(60)]
    rows = [*enumerate([*texts, None, "", "abc", "a" * 40_000 + "1bcdefg"]), (None, texts[0]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit(1)).repartition(3)
    n = collections.Counter()
    for key, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            word = run if h % 7 else run[: h % len(run)] + run[h % len(run) + 1 :]
            n[word] += len(word) >= 6
    n = +n
    assert dict(map(tuple, count_words(docs, slip=7).collect())) == n
    forms, want = {}, []
    for word in n:
        others = sorted((-n[x], x) for x in n if x != word and near(x, word))
        forms[word] = others[0][1] if others and -others[0][0] >= 5 * n[word] else None
        want.append([word, forms[word], word, n[word], len(others), n[forms[word]] if forms[word] else None])
    for row in want:
        while forms[row[2]]:
            row[2] = forms[row[2]]
    assert any(row[1] != row[2] and row[1] for row in want)
    got = spelling_forms(count_words(docs, slip=7)).collect()
    assert sorted(map(str, map(list, got))) == sorted(map(str, want))
    assert spelling_forms(count_words(docs.where("false"))).count() == 0


def test_columns_of_the_reports(spark, sf0001):
    packed = packed_sequences(spark, sf0001)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert packed.select("doc_id").distinct().count() == documents.count()
    assert token_alignment(spark, sf0001).where("n_links >= n_groups").count() == documents.count()
    assert spelling_variants(spark, sf0001).where("n < 5 or char_length(word) < 6").isEmpty()
