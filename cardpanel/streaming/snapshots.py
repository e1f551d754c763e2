"""Immutable, numbered table snapshots for ``foreachBatch`` sinks.

Micro-batch N writes ``<root>/batch=<N>``; a replay of N after a failure
rewrites the same folder, so output is exactly-once.  Readers take the
newest folder whose write completed (it holds ``_SUCCESS``).  A snapshot is
never overwritten while it is the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def completed_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(batch_id, path)`` of every completed snapshot under ``root``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch="):
            path = f"{root.rstrip('/')}/{name}"
            done_fs, done = _fs(spark, f"{path}/_SUCCESS")
            if done_fs.exists(done):
                out.append((int(name.split("=", 1)[1]), path))
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Newest completed snapshot, optionally only among batches below ``before``."""
    snaps = [s for s in completed_snapshots(spark, root) if before is None or s[0] < before]
    return snaps[-1][1] if snaps else None


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> str:
    path = snapshot_path(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path
