"""Session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock, _writers, _before = Lock(), Counter(), {}


def build_session(app_name: str = "cardpanel", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins are split at run time; the session time zone is UTC because
    every timestamp of the data model is zone-less.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session without one (development runs, tests) gets a fresh
    scratch folder, registered so later calls share it; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="cardpanel-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Removes shuffle files as soon as a query ends; the last of several threads restores the setting."""
    key = id(spark)
    with _lock:
        if not _writers[key]:
            _before[key] = spark.conf.get(_CLEANUP)
            spark.conf.set(_CLEANUP, "true")
        _writers[key] += 1
    try:
        yield
    finally:
        with _lock:
            _writers[key] -= 1
            if not _writers[key]:
                spark.conf.set(_CLEANUP, _before.pop(key))


def materialize(df: DataFrame, name: str = "stage", by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used where one intermediate feeds two plans (a table and a scalar subquery
    over it), so upstream shuffles run once; the written table also cuts the
    lineage, so a lost executor does not send work back to the source scan.
    Shuffle files of the write are removed as soon as the table stands.
    With ``by``, a column of few values, a reader of one value opens only that value's files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    # Rebalancing gives each value a few files of even size instead of one from every task.
    writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
    with _freeing_shuffles(spark):
        writer.parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote to the shared folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``materialize`` returned, once nothing built on them is read any more."""
    for table in tables:
        remove(table.sparkSession, _written.pop(table))
