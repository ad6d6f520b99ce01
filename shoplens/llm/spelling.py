"""Spelling variants: words one letter apart, and the common form that each goes back to."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import stored, table_path


COUNTED_WORDS = 200_000


def count_words(docs: DataFrame, min_length: int = 6, slip: int | None = 199, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often each word of ``min_length`` letters or more stands in all texts, as (word, n).

    A word is an unbroken run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    in lower case.  With ``slip``, a hash of a document's id and a word decides whether
    the word loses a letter in that document: one word in ``slip`` does.  This plants
    misspellings that are the same in every run.  NULL texts have no words; a NULL id
    counts as an empty one.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, long = Counter(), re.compile("[a-zÀ-ÿ]{%d,}" % max(min_length, 1))

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                own = Counter(long.findall((text or "").encode().lower().decode()))  # bytes.lower() changes A-Z only
                if slip:
                    start = zlib.crc32(f"{key or ''}:".encode())
                    for word in [w for w in own if zlib.crc32(w.encode(), start) % slip == 0]:
                        n, at = own.pop(word), zlib.crc32(word.encode(), start) % len(word)
                        if len(word) > min_length:
                            words[word[:at] + word[at + 1 :]] += n
                words.update(own)
                if len(words) > COUNTED_WORDS:
                    yield rows()
                    words.clear()
        yield rows()

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, as (word, near), in both orders.

    ``words`` has different words in column ``word``.  The longer of two words (of equal
    ones, the later) is cut into two disjoint chunks, its halves: one edit leaves one of
    them whole.  The other word gives its grams of the same size with their positions, of
    which only those can match that lie where a chunk lies or one letter before.
    Words that meet in a chunk are then compared in full.
    """
    size = F.char_length("word").cast("int")

    def gram(start: Column, length: Column, number: int, total: Column) -> Column:
        return F.struct(total.alias("size"), F.lit(number).alias("chunk"), F.substring("word", start + 1, length).alias("gram"))

    half = F.floor(size / 2).cast("int")
    chunks = F.array(gram(F.lit(0), half, 0, size), gram(half, size - half, 1, size))
    grams = []
    for longer in (0, 1):  # letters that the other word has more
        total = size + longer
        half = F.floor(total / 2).cast("int")
        grams += [gram(F.lit(0), half, 0, total), gram(half - longer, total - half, 1, total)]
    long = words.select(F.col("word").alias("long"), F.inline(chunks))
    short = words.select(F.col("word").alias("short"), F.inline(F.array(*grams)))
    met = long.join(short, ["size", "chunk", "gram"]).where("char_length(short) < size or short < long")
    # pairs that share the first chunk too are found there
    once = F.expr("chunk = 0 or left(long, int(size / 2)) <> left(short, int(size / 2))")
    pairs = met.where(once & (F.levenshtein("long", "short", 1) == 1)).select("long", "short")
    return pairs.select(F.inline(F.expr("array(struct(long as word, short as near), struct(short as word, long as near))")))


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """The common form of each word in ``words`` (word, n).

    A word's ``form`` is the most frequent of the words one letter apart (of equal ones the
    first in code-point order) if that is at least ``times`` (2 or more) as frequent as the word; else NULL.
    Returns word, form, root (the end of the chain of forms; the word itself without a
    form), n, n_near (words one letter apart) and form_n (the form's n).
    """
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    common = F.col("form_n") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form_n")).alias("form_n")
    )
    found = stored(found, "spelling/forms")
    # every step leads to a more frequent word, so the chains end; each pass follows twice as many steps
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "spelling/roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    named = found.join(roots.select("word", "root"), "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of six letters or more that stand in the documents five times or more, with their common forms."""
    words = count_words(spark.read.parquet(table_path(data_dir, "documents")))
    return spelling_forms(stored(words.where("n >= 5"), "spelling/words"))
