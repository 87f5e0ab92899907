"""Where jobs write their tables, and the write-then-read pattern they share.

Jobs write to a shared folder that every executor can reach.  The folder is,
in order of preference:

1. the session setting ``spark.wattframe.outputDir``;
2. ``<spark.checkpoint.dir>/wattframe`` when the cluster names a checkpoint folder;
3. on a ``local[...]`` master only, a fresh temporary folder made for this
   session (and registered as its checkpoint folder).

On a cluster without either setting the job stops with an error rather than
writing to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.wattframe.outputDir"
_LOCAL_ROOTS: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a session-local one only on a local master."""
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="wattframe-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/checkpoints")
    return _LOCAL_ROOTS[key]


def output_root(spark: SparkSession) -> str:
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/wattframe"


def table_location(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_run_id() -> str:
    """A folder name that sorts in creation order and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new run of the table at ``path`` and return that run read back.

    Each call writes ``<path>/run=<id>`` and never touches earlier runs; the
    latest run is the table's current content (see :func:`read_latest`).
    Reading the written files back cuts the lineage: later steps and retries
    start from them instead of recomputing the whole plan.
    """
    target = f"{path}/run={new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def latest_run(spark: SparkSession, path: str) -> str | None:
    """Folder of the last run that was committed; failed and running ones do not count."""
    runs = [f"{path}/{d}" for d in list_dirs(spark, path) if d.startswith("run=")]
    return next((run for run in reversed(runs) if _committed(spark, run)), None)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a table written by :func:`write_table`."""
    run = latest_run(spark, path)
    if run is None:
        raise FileNotFoundError(f"no run written under {path}")
    return spark.read.parquet(run)


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch as ``<folder>/batch=<id>/attempt=<run>``; earlier attempts stay untouched.

    A batch replayed after a failure writes a new attempt with the same rows;
    :func:`read_batches` reads one committed attempt per batch.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch={batch_id}/attempt={new_run_id()}")


def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All batches of a folder written by :func:`write_batch`, one committed attempt each, with ``batch``."""
    paths = []
    for b in list_dirs(spark, folder):
        if not b.startswith("batch="):
            continue
        attempts = [a for a in list_dirs(spark, f"{folder}/{b}") if a.startswith("attempt=")]
        done = [a for a in attempts if _committed(spark, f"{folder}/{b}/{a}")]
        if done:
            paths.append(f"{folder}/{b}/{done[-1]}")
    reader = spark.read.option("basePath", folder)
    if schema is not None:
        reader = reader.schema(schema)
    if not paths:
        raise FileNotFoundError(f"no committed batch under {folder}")
    return reader.parquet(*paths).drop("attempt")
