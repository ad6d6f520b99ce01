"""Reading the shop tables with their declared types, and the shared work folder.

Tables are Parquet, one dataset per table name under a data folder.  Reads go
through a ``select`` of casts to the declared schema: when the stored type
already matches, Catalyst drops the cast, so filters and column pruning still
reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import itertools
import pathlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shoplens.sources.schemas import NAMESPACE_NAMES, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` is stored under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``data_dir`` typed as declared."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext's checkpoint folder; None without one, or where there
    is no SparkContext (Spark Connect)."""
    try:
        sc = spark.sparkContext
    except Exception:
        return None
    return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's ``spark.checkpoint.dir``.

    Jobs that write tables or cut lineage put their output below it.  It is
    read from the session; a cluster sets it to shared storage.
    """
    value = None
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if not value:
        value = _context_checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def _code_digest() -> str:
    """Digest of this package's source, so results of other code are not reused."""
    global _CODE_DIGEST
    if _CODE_DIGEST is None:
        root = pathlib.Path(__file__).resolve().parent.parent
        h = hashlib.sha1()
        for path in sorted(root.rglob("*.py")):
            h.update(path.relative_to(root).as_posix().encode())
            h.update(path.read_bytes())
        _CODE_DIGEST = h.hexdigest()[:12]
    return _CODE_DIGEST


_CODE_DIGEST: str | None = None


def run_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """A folder for one job over given inputs, stable across restarts.

    The folder name is derived from the inputs and the code version, so
    rerunning the same job over the same data finds the earlier run's
    progress, while other inputs or changed code get their own folder.
    """
    digest = hashlib.sha1("|".join(map(str, (*inputs, _code_digest()))).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/shoplens/{job}/{digest}"


def _files_of(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Path, time and size of every file of the named tables; no content is read."""
    files = spark.read.format("binaryFile").load([table_path(data_dir, name) for name in names])
    return files.select("path", "modificationTime", "length")


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> int:
    """A number that changes when files of the named tables are added, replaced or removed.

    Taken from the files' paths, sizes and times; no content is read, and the
    listing is combined on the executors.
    """
    files = _files_of(spark, data_dir, names)
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0] or 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end: Spark adds ``_SUCCESS`` last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def stream_dir(spark: SparkSession, job: str, data_dir: str, names: list[str], *inputs: object) -> str:
    """A folder for a streaming job, the same for as long as its tables only gain files.

    The folder records the files that were there when the job started.  Once
    one of them has been replaced or removed, what the stream counted no longer
    holds, and the job begins anew in the next folder.  A file that arrives
    while a stream runs is recorded when the job is started again.
    """
    base = run_dir(spark, job, data_dir, *inputs)
    files = _files_of(spark, data_dir, names)
    for number in itertools.count():
        record = f"{base}/{number}/files"
        new = files
        if is_complete(spark, record):
            known = spark.read.schema(files.schema).parquet(record)
            if not known.subtract(files).isEmpty():
                continue
            new = files.subtract(known)
            if new.isEmpty():
                return f"{base}/{number}"
        new.write.mode("append").parquet(record)
        return f"{base}/{number}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of ``job``."""
    return f"{shared_dir(spark)}/shoplens/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the table, so a lost executor never repeats what
    came before, and every reader sees the same rows.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read stored table ``name`` as a stream of its files, typed as declared.

    A table stored as one file is picked out of its folder with a file-name
    filter; a table stored as a folder of part files is streamed as is, new
    files arriving as new micro-batches (at most ``max_files_per_trigger``
    files each, when given).
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def literal_rows(spark: SparkSession, schema: str | T.StructType, rows: list[tuple]) -> DataFrame:
    """A small frame of literal rows, built on the JVM (no Python worker)."""
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    values = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*values)))


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the tables of ``data_dir`` as temporary views for Spark SQL.

    Each table is typed as declared and registered under its stored name
    (``shop_orders``) and, for the four shop tables, its short name
    (``orders``).  Tables missing from the folder are skipped.  Returns the
    registered view names.
    """
    registered = []
    for name in names or list(SCHEMAS):
        try:
            df = read_table(spark, data_dir, name)
        except AnalysisException:
            continue
        df.createOrReplaceTempView(name)
        registered.append(name)
        if name in NAMESPACE_NAMES:
            df.createOrReplaceTempView(NAMESPACE_NAMES[name])
            registered.append(NAMESPACE_NAMES[name])
    return registered
