"""Shared-storage helpers: table loading, work folders and persisted results.

Intermediate results that several jobs reuse (per-file feed aggregates, the
landing status) are written once as Parquet under the cluster's checkpoint
folder (``spark.checkpoint.dir``) and read back.  That cuts lineage, so a
lost executor only recomputes from the written table, and later jobs in the
same session skip the ingest.
"""

from __future__ import annotations


import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCK = threading.Lock()
_PERSISTED: dict[tuple, str] = {}


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder (one Parquet dataset per table)."""
    return spark.read.parquet(table_path(sf_dir, name))


def table_version(spark: SparkSession, sf_dir: str, *names: str) -> tuple:
    """What changes when a table's files do: path, bytes, file count and time of change."""
    found = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(sf_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(path)
        found.append((str(path), summary.getLength(), summary.getFileCount(),
                      fs.getFileStatus(path).getModificationTime()))
    return tuple(found)


def plan_bytes(table: DataFrame) -> int | None:
    """The planner's size of ``table`` (of files: their bytes), without a job; None if it has no idea."""
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < 1 << 50 else None


def broadcast_if_small(table: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """Mark a written table for broadcast if its files hold at most ``max_bytes``.

    The size comes from the file listing, so no job runs.  A larger table is joined as the
    planner chooses.
    """
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(table) if size <= max_bytes else table


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder is not
    visible to executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="stockflow-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def persist(spark: SparkSession, df: DataFrame, name: str, key: tuple | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and read it back.

    With a ``key``, a later call with the same key in the same application
    reuses the written table instead of recomputing it.
    """
    full_key = (spark.sparkContext.applicationId, name, key) if key is not None else None
    with _LOCK:
        path = _PERSISTED.get(full_key) if full_key else None
    if path is None or not _exists(spark, path):
        path = work_dir(spark, name)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if full_key:
            with _LOCK:
                _PERSISTED[full_key] = path
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def small_side(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows.

    The count is a cheap job over a small table (a landing log, a code table
    or an aggregate bounded by code domains).  Above the bound the join
    falls back to a shuffle join chosen by the planner.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


