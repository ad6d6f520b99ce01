"""Exactly-once keyed aggregates with Structured Streaming.

A streaming aggregation runs in update mode: each micro-batch emits only
the groups it changed.  ``foreachBatch`` writes them to
``<sink>/changes/epoch=<id>``, overwriting that epoch's folder, so a
micro-batch that is replayed after a failure rewrites the same rows instead
of adding them again; the aggregation state lives in the checkpoint.  The
current result is the row of each key from its latest epoch.

Every ``snapshot_every`` epochs the micro-batch also writes the current
result to ``<sink>/snapshots/epoch=<id>``; reading the result then takes the
newest snapshot plus only the epochs after it (pruned by the ``epoch``
partition filter), so the read stays bounded however long the stream runs.

Per-trigger work is proportional to the changed keys, no watermark is
needed (late rows are still counted), and a restart with the same
checkpoint counts no row twice.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.sources.tables import literal_rows


def _epochs_of(spark: SparkSession, path: str) -> list[int]:
    """Epoch numbers present under ``path`` (from the listed file paths)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return []
    return sorted({int(m.group(1)) for f in files if (m := re.search(r"/epoch=(\d+)/", f))})


def latest_per_key(
    spark: SparkSession,
    sink_dir: str,
    keys: Sequence[str],
    schema: str | None = None,
    upto: int | None = None,
) -> DataFrame:
    """Current result of a keyed aggregate: each key's row from its latest
    epoch (at most ``upto``), starting from the newest snapshot.

    ``max_by`` over the epoch is combined map-side, so a hot key never
    gathers its versions in one place.  Returns an empty frame of ``schema``
    before the first epoch is written.
    """
    snapshots = [e for e in _epochs_of(spark, f"{sink_dir}/snapshots") if upto is None or e <= upto]
    try:
        changes = spark.read.parquet(f"{sink_dir}/changes")
        _ = changes.schema
    except AnalysisException:
        if schema is None:
            raise
        return literal_rows(spark, schema, [])
    if upto is not None:
        changes = changes.where(F.col("epoch") <= upto)
    if snapshots:
        newest = snapshots[-1]
        base = spark.read.parquet(f"{sink_dir}/snapshots/epoch={newest}").withColumn("epoch", F.lit(newest))
        changes = base.unionByName(changes.where(F.col("epoch") > newest))
    values = [c for c in changes.columns if c not in set(keys) | {"epoch"}]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_keyed_aggregate(
    stream: DataFrame,
    keys: Sequence[Column],
    aggregates: Sequence[Column],
    sink_dir: str,
    checkpoint_dir: str,
    trigger_every: str | None = None,
    query_name: str | None = None,
    snapshot_every: int = 50,
):
    """Run a keyed streaming aggregate whose changed groups land in ``sink_dir``.

    Without ``trigger_every`` it processes everything that has arrived and
    stops.  With it (for example ``"1 minute"``) it keeps running on that
    trigger: the call returns once the rows present at start are processed,
    and the running query (named ``query_name``) stays in ``spark.streams``.
    """
    grouped = stream.groupBy(*keys).agg(*aggregates)
    key_names = grouped.columns[: len(keys)]

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/changes/epoch={epoch_id}")
        if snapshot_every and epoch_id > 0 and epoch_id % snapshot_every == 0:
            current = latest_per_key(batch.sparkSession, sink_dir, key_names, upto=epoch_id)
            current.write.mode("overwrite").parquet(f"{sink_dir}/snapshots/epoch={epoch_id}")

    writer = (
        grouped.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_epoch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return start_stream(writer, trigger_every)


def start_stream(writer, trigger_every: str | None = None):
    """Start a stream: to completion of what has arrived, or continuously on
    ``trigger_every`` after processing what is already there."""
    if trigger_every is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime=trigger_every).start()
    query.processAllAvailable()
    return query
