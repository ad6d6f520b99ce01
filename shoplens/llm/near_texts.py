"""Groups of texts that share most of their word shingles (n-gram Jaccard join)."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.prefix_tree import similar_sets
from shoplens.llm.words import shingle_sets
from shoplens.operators.graph import components
from shoplens.operators.relational import only_listed
from shoplens.sources.tables import stored, table_path

SIGNATURE = "n_shingles long, set_key long, prefix array<long>"
#: Sets that one task compares with each other; larger families are cut.
PART_SETS = 1000


def near_text_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link texts whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct
    shingles of the text, A-Z in lower case) and ``component_id``, the smallest
    id that can be reached over links, its own included.  All links count:
    none is estimated or left out.  Texts of fewer words have their whole word
    sequence as one shingle; texts without words and NULL texts have none and
    link with nothing.  Repeated rows are copies of each other; a NULL id
    belongs to its text's component but never names one (a component without
    any id has NULL).  Other columns of ``docs`` are not looked at.

    How it works, each step a Spark job over all texts:

    1. Every text gets a key of its shingle set (equal sets are one from here
       on) and a prefix of the set in hash order, about a fifth of it: sets
       that are similar share at least a twentieth of a set in these prefixes.
       Only sets that share so much with others are candidates.
    2. The candidates' whole sets are made from their texts.  Shingles found in one set
       only are dropped, and with them all sets that have too few others left to
       be similar to any.  The rest is linked into families over the rarer of their shared
       shingles: similar texts are always in one family, unlike ones seldom.
    3. The families' whole sets are compared with a prefix tree
       (:func:`~shoplens.llm.prefix_tree.similar_sets`), up to ``PART_SETS`` in a task.  A larger
       family is cut into parts that share a pivot; then only sets outside its
       largest component are compared with all its parts.

    Keys and shingles are 64-bit hashes: two different sets get one key with a
    chance of 1 in 3.7e19 per pair.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.select("id", F.inline(F.array(_signature(words, percent)("text")))), "near_texts/sets")
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"))

    # a set that is similar to one of n shingles has percent * n / 100 of them or more
    common = F.ceil(F.col("n_shingles") * percent / 100 - 1e-9)
    prefixes = signed.where("n_shingles > 0").select("set_key", "n_shingles", F.explode("prefix").alias("shingle"))
    candidates = _sharing(prefixes, F.floor(common / 20)).select("set_key")
    candidates = stored(candidates.join(sets, "set_key"), "near_texts/candidates")
    # a few other texts pass these two filters; they only make more sets candidates, so no text is shuffled to leave them out
    whole = only_listed(texts, "id", candidates, "first_id").select("id", F.inline(F.array(_shingles(words)("text"))))
    whole = stored(only_listed(whole, "set_key", candidates, "set_key").select("id", "set_key", "shingles"), "near_texts/whole")

    families = stored(_families(_sharing(_single_shingles(whole), common)), "near_texts/families")
    pieces = families.groupBy("family").agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("parts"))
    families = families.join(pieces, "family").withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"))
    families = stored(families.join(sets, "set_key").select("family", "part", "parts", "set_key", "first_id"), "near_texts/parts")
    whole = only_listed(only_listed(whole, "set_key", families, "set_key"), "id", families, "first_id")
    whole = families.join(whole, "set_key").where("first_id <=> id").select("family", "part", "parts", "set_key", "shingles")

    def compared(members: DataFrame) -> DataFrame:
        """Links among the rows of each (family, part, other)."""
        return members.groupBy("family", "part", "other").applyInPandas(_links(percent), "a long, b long")

    pivots = whole.where("parts > 1 and set_key = family").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    first = whole.union(pivots).withColumns({"other": F.lit(-1), "probe": F.lit(True)})
    links = stored(compared(first), "near_texts/links")
    found = stored(components(links), "near_texts/components")

    cut = families.where("parts > 1").join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
    cut = cut.withColumn("component", F.coalesce("component", "set_key"))
    largest = cut.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", "count").alias("largest"))
    outside = stored(cut.join(largest, "family").where("component <> largest").select("family", "part", "parts", "set_key"), "near_texts/outside")
    if not outside.isEmpty():
        probes = outside.select(
            "family", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "set_key", F.lit(True).alias("probe")
        )
        met = probes.select("family", "part", "other").distinct()
        others = cut.select("family", F.col("part").alias("other"), "set_key").join(met, ["family", "other"])
        others = others.select("family", "part", "other", "set_key", F.lit(False).alias("probe"))
        both = probes.union(others).groupBy("family", "part", "other", "set_key").agg(F.max("probe").alias("probe"))
        links = links.union(compared(both.join(whole.where("parts > 1").select("set_key", "shingles"), "set_key")))
        found = stored(components(links), "near_texts/components")

    named = sets.join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("component", F.coalesce("component", "set_key"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_key", "component_id")
    lone = signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    linked = signed.where("n_shingles > 0").join(named, "set_key").select("id", "n_shingles", "component_id")
    return linked.union(lone).withColumnRenamed("id", id_col)


def _single_shingles(whole: DataFrame) -> DataFrame:
    """Packed sets as rows of (set_key, n_shingles, shingle)."""
    # exploded where it is made: Spark would unpack a named array twice, first to filter by its size, in a Python worker each
    return whole.select("set_key", (F.length("shingles") / 8).cast("int").alias("n_shingles"), F.explode(_numbers("shingles")).alias("shingle"))


def _sharing(shingles: DataFrame, least: Column) -> DataFrame:
    """Sets with ``least`` shingles or more that other sets have too, as (set_key, own, least).

    ``shingles`` has (set_key, n_shingles, shingle); ``own`` is the list of the shared ones, the rarest first.
    """
    # one window instead of counting and joining: the shingles, by far the most rows here, are shuffled once
    alike = Window.partitionBy("shingle")
    ends = {"texts": F.count("*").over(alike), "one": F.min("set_key").over(alike), "two": F.max("set_key").over(alike)}
    own = shingles.withColumns(ends).where("one <> two").groupBy("set_key")
    own = own.agg(F.first("n_shingles").alias("n_shingles"), F.sort_array(F.collect_set(F.struct("texts", "shingle"))).alias("own"))
    own = own.withColumn("least", F.greatest(F.lit(1), least).cast("int"))
    return own.where(F.size("own") >= F.col("least")).select("set_key", "own", "least")


def _families(sharing: DataFrame) -> DataFrame:
    """Sets that may be similar to another one, as (set_key, family): similar sets are in one family."""
    # of the shingles that two similar sets have in common, one at least is among the rarer ones of both
    rarer = F.slice("own.shingle", 1, F.size("own") - F.col("least") + 1)
    kept = stored(sharing.select("set_key", F.explode(rarer).alias("shingle")), "near_texts/shared")
    hubs = kept.groupBy("shingle").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("last")).where("hub <> last")
    edges = kept.join(hubs, "shingle").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
    return components(edges).toDF("set_key", "family")


def _key(shingles: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True)


def _signature(words: int, percent: int):
    @F.arrow_udf(SIGNATURE)
    def signature(texts: pa.Array) -> pa.Array:
        sizes, keys, prefixes = [], [], []
        for s in shingle_sets(texts, words):
            n = len(s)
            sizes.append(n)
            keys.append(_key(s.tobytes()))
            prefixes.append(s[: n - -(-percent * n // 100) + max(1, n // 20)].view(np.int64) if n else s.view(np.int64))
        ends = np.cumsum([0, *map(len, prefixes)])
        values = pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes]))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists], ["n_shingles", "set_key", "prefix"])

    return signature


def _shingles(words: int):
    @F.arrow_udf("set_key long, shingles binary")
    def shingles(texts: pa.Array) -> pa.Array:
        sets = [s.tobytes() for s in shingle_sets(texts, words)]
        return pa.StructArray.from_arrays([pa.array(map(_key, sets), pa.int64()), pa.array(sets, pa.binary())], ["set_key", "shingles"])

    return shingles


@F.arrow_udf(T.ArrayType(T.LongType()))
def _numbers(sets: pa.Array) -> pa.Array:
    sets = sets.to_pylist()
    ends = np.cumsum([0, *(len(s) // 8 for s in sets)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(sets), np.int64)))


def _links(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("probe", ascending=False).drop_duplicates("set_key")
        keys = rows["set_key"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        probes = rows["probe"].to_numpy(bool)
        pairs = similar_sets(sets, percent, None if probes.all() else probes)
        return pd.DataFrame([(keys[x], keys[y]) for x, y in pairs], columns=["a", "b"], dtype="int64")

    return links


def near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by 4-word shingles at a Jaccard similarity of 0.85 or more."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_text_groups(docs, words=4, percent=85)
