"""Groups of embedding vectors that point in almost the same direction."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.graph import components
from shoplens.sources.tables import stored, table_path


TILE_ROWS = 4096
SAMPLE_ROWS = 10_000
#: Dimensions after which products are bounded, as shares of all.
STAGES = (0.25, 0.5)


def near_vector_groups(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, comparing every vector with every other.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id that can be reached over
    links, its own included) and ``kept`` (whether that is its own).  Vectors that
    are NULL, empty, zero, or hold NULL or non-finite numbers link with nothing;
    a shorter vector counts as filled up with zeros.  Repeated rows are linked
    with each other; a NULL id names no component.  Other columns are not looked at.

    Equal vectors are compared once for all.  The rest is dealt into tiles of
    about ``TILE_ROWS``, and each pair of tiles is one group's work: the vectors
    are turned so that the dimensions that vary most (on a sample of
    ``SAMPLE_ROWS``) come first; products of the leading dimensions plus the
    product of what remains of both lengths bound the cosine, and only rows and
    columns that can still reach ``least`` go on to further dimensions.  Any
    turn gives the same links, so the sample affects speed only.  The work grows
    with the square of the number of different vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), _plain(F.col(vector_col).cast("array<double>")).alias("vector"))
    rows = stored(rows.withColumn("vector_key", F.xxhash64("vector")), "near_vectors/rows")
    usable = rows.where("vector is not null")
    different = usable.groupBy("vector_key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    different = stored(different, "near_vectors/different")
    total, width = different.agg(F.count("*"), F.max(F.length("vector"))).first()
    turn = _turn(different, width or 0)
    tiles = max(1, -(-total // TILE_ROWS))
    packed = (
        different.withColumn("tile", F.pmod("vector_key", F.lit(tiles)).cast("int"))
        .groupBy("tile")
        .applyInPandas(_packed(width or 0), "tile int, vector_keys binary, copies binary, vectors binary")
    )
    packed = stored(packed, "near_vectors/tiles")
    pairs = packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other"))
    pairs = pairs.select(F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), *packed.columns)
    found = pairs.groupBy("one", "two").applyInPandas(_compared(turn, least), "a long, b long, links long")
    found = stored(found, "near_vectors/links")
    linked = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "vector_key")
    joined = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "vector_key")

    named = different.select("vector_key", "first_id", "copies").join(linked, "vector_key", "left").join(joined, "vector_key", "left")
    named = named.withColumn("component", F.coalesce("component", "vector_key"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("vector_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    lone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    result = usable.join(named, "vector_key").select("id", "n_links", "component_id").union(lone)
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


@F.arrow_udf(T.BinaryType())
def _plain(vectors: pa.Array) -> pa.Array:
    """The numbers of each usable vector, scaled to at most 1 if they are extreme; NULL for others."""
    out = []
    for vector in vectors:
        x = np.array(vector.as_py() or [], float) if vector.is_valid else np.zeros(0)
        x = np.trim_zeros(x, "b")
        if not len(x) or not np.isfinite(x).all():
            out.append(None)
            continue
        largest = np.abs(x).max()
        out.append((x if 1e-100 < largest < 1e100 else x / largest).tobytes())
    return pa.array(out, pa.binary())


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), float).reshape(len(vectors), -1)


def _turn(different: DataFrame, width: int) -> np.ndarray:
    """Principal axes of a sample of unit vectors as columns, the most varying first."""
    if not width:
        return np.zeros((0, 0))
    sample = different.select("vector_key", "vector").orderBy(F.hash("vector_key"), "vector_key").limit(SAMPLE_ROWS).toPandas()
    x = _matrix(list(sample["vector"]), width)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1].copy()


def _packed(width: int):
    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "tile": rows["tile"].iloc[:1],
                "vector_keys": [rows["vector_key"].to_numpy(np.int64).tobytes()],
                "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
                "vectors": [b"".join(v.ljust(width, b"\0") for v in rows["vector"])],
            }
        )

    return packed


def _compared(turn: np.ndarray, least: float):
    def compared(tiles: pd.DataFrame) -> pd.DataFrame:
        """Links of one pair of tiles: (a, NULL, how many rows a is linked with) and (a, b, 0) to connect them."""
        sides = []
        for tile in tiles.drop_duplicates("tile").itertuples():
            x = np.frombuffer(tile.vectors, float).reshape(-1, len(turn))
            length = np.linalg.norm(x, axis=1)
            sides.append((np.frombuffer(tile.vector_keys, np.int64), np.frombuffer(tile.copies, np.int64), x, length, x / length[:, None] @ turn))
        same = len(sides) == 1
        (keys, copies, x, length, z), (other_keys, other_copies, y, other_length, other_z) = sides[0], sides[-1]
        row, column = np.arange(len(x)), np.arange(len(y))
        for share in STAGES:
            n = max(1, int(share * len(turn)))
            # one more dimension holds the length of the rest: the products are then upper bounds
            ahead, below = (np.column_stack([s[:, :n], np.linalg.norm(s[:, n:], axis=1)]).astype(np.float32) for s in (z[row], other_z[column]))
            able = ahead @ below.T >= least - 1e-4
            if same:
                able &= row[:, None] != column
            row, column = row[able.any(axis=1)], column[able.any(axis=0)]
        linked = x[row] @ y[column].T / np.outer(length[row], other_length[column]) >= least
        if same:
            linked &= row[:, None] != column
        counts = [(keys[row], linked @ other_copies[column])]
        if not same:
            counts.append((other_keys[column], linked.T @ copies[row]))
        out = [pd.DataFrame({"a": k[n > 0], "b": pd.array([None] * int((n > 0).sum()), "Int64"), "links": n[n > 0]}) for k, n in counts]
        left = linked.any(axis=1)
        while left.any():
            rows, before = np.arange(len(left)) == left.argmax(), 0
            while rows.sum() > before:
                before = rows.sum()
                columns = linked[rows].any(axis=0)
                rows = rows | linked[:, columns].any(axis=1)
            left &= ~rows
            ends = np.union1d(keys[row[rows]], other_keys[column[columns]])
            out.append(pd.DataFrame({"a": ends[1:], "b": pd.array([ends[0]] * (len(ends) - 1), "Int64"), "links": 0}))
        return pd.concat(out)

    return compared


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.9 or more."""
    return near_vector_groups(spark.read.parquet(table_path(data_dir, "embeddings")))
