"""Lines that many documents repeat, kept in one document only."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.store import beside
from shoplens.llm.words import SPACES
from shoplens.sources.tables import stored, table_path


def repeated_line_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Mark lines found in ``min_docs`` documents or more; the document with the largest id keeps its own.

    Lines are compared without white space at their ends and with A-Z in lower
    case, and count when ``min_chars`` characters or more remain.  Returns a row
    (id, text_key, n_dropped, keep) for each document that loses lines:
    ``text_key`` is the text's ``xxhash64``, ``keep`` a zlib-compressed bitmap
    with a bit per line, most significant first, 1 for lines that stay.

    Documents without text have no line to lose.  Rows with a NULL id are left
    out: they neither lose lines nor count.  Rows of one id are one document.

    The lines' hashes are dealt out by ranges of (hash, document), sorted by
    document and position, and streamed once: where a hash begins, its keeper
    is the first document.  A line that a third of all documents share spans
    several ranges, whose counts are added up.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    lines = texts.where("id is not null and text is not null").select("id", "text_key", F.inline(_long_lines(min_chars)("text")))
    lines = stored(lines, "line_dedup/lines")
    ranges = lines.select("line", "id", "position").repartitionByRange("line", F.desc("id"))
    ranges = ranges.sortWithinPartitions("line", F.desc("id"), "position")
    repeated = (
        ranges.mapInPandas(_first_occurrences(min_docs), "line long, keeper long, docs long")
        .groupBy("line")
        .agg(F.max("keeper").alias("keeper"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = lines.join(repeated, "line").where("id <> keeper")
    return (
        dropped.groupBy("id", "text_key")
        .agg(F.first("n_lines").alias("n_lines"), F.collect_set("position").alias("positions"))
        .select("id", "text_key", F.size("positions").cast("long").alias("n_dropped"), _bitmap("n_lines", "positions").alias("keep"))
    )


def apply_line_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``bitmaps`` drops, and with ``n_dropped`` appended.

    The other columns and rows stay as they are; a column of ``docs`` called ``n_dropped``
    is kept under another name (:func:`~shoplens.llm.store.kept_names`).
    """
    docs = beside(docs, "n_dropped")
    marks = bitmaps.select(
        F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.col("n_dropped").alias("__dropped"), F.col("keep").alias("__keep")
    )
    joined = docs.join(marks, (F.col(id_col) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__key")), "left")
    kept = F.when(F.col("__keep").isNull(), F.col(text_col)).otherwise(_kept_lines(text_col, "__keep"))
    columns = [kept.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.coalesce("__dropped", F.lit(0)).alias("n_dropped"))


def _long_lines(min_chars: int):
    @F.arrow_udf("array<struct<line: long, position: int, n_lines: int>>")
    def long_lines(texts: pa.Array) -> pa.Array:
        keys, positions, totals, ends = [], [], [], [0]
        for text in texts.cast(pa.binary()):
            lines = text.as_py().split(b"\n")
            for position, line in enumerate(lines):
                key = line.strip(SPACES)
                if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                    keys.append(int.from_bytes(hashlib.blake2b(key.lower(), digest_size=8).digest(), "little", signed=True))
                    positions.append(position)
                    totals.append(len(lines))
            ends.append(len(keys))
        rows = pa.StructArray.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(positions, pa.int32()), pa.array(totals, pa.int32())], ["line", "position", "n_lines"]
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return long_lines


def _first_occurrences(min_docs: int):
    def first_occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The first document of each line and how many have it, of lines that may reach ``min_docs``.

        A line that may go on in another batch or range is always passed on.
        """
        last = None
        for rows in batches:
            rows = rows.drop_duplicates(["line", "id"])
            if len(rows) and last == tuple(rows.iloc[0][["line", "id"]]):
                rows = rows.iloc[1:]
            if not len(rows):
                continue
            last = tuple(rows.iloc[-1][["line", "id"]])
            line, doc = rows["line"].to_numpy(), rows["id"].to_numpy()
            first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
            docs = np.diff(np.append(first, len(line)))
            passed = docs >= min_docs
            passed[[0, -1]] = True
            yield pd.DataFrame({"line": line[first], "keeper": doc[first], "docs": docs})[passed]

    return first_occurrences


@F.arrow_udf(T.BinaryType())
def _bitmap(n_lines: pa.Array, positions: pa.Array) -> pa.Array:
    out = []
    for n, dropped in zip(n_lines.to_pylist(), positions.to_pylist()):
        keep = np.ones(n, bool)
        keep[dropped] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


@F.arrow_udf(T.StringType())
def _kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, bitmap in zip(texts, bitmaps):
        if not bitmap.is_valid:
            out.append(None)
            continue
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
        out.append("\n".join([line for line, stays in zip(text.as_py().split("\n"), keep) if stays]))
    return pa.array(out, pa.string())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its number of lines, how many go as repeats, and the digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_lines", F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + F.lit(1).cast("long"))
    kept = apply_line_bitmaps(docs, repeated_line_bitmaps(docs))
    return kept.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"), "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
