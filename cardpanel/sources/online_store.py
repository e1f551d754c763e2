"""The online store on disk: buckets of keys, of which a sync rewrites only those it touches.

Under the root, ``data/<n>`` holds the buckets that version n wrote, and ``versions`` a small
table per version that names the newest folder of every bucket.  Data is written first and
the version's table last, so a reader always sees a complete store and nothing that it reads is
ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardpanel.operators import store as st
from cardpanel.session import discard, materialize
from cardpanel.sources.tables import SCHEMAS
from cardpanel.streaming.snapshots import completed_snapshots, snapshot_path, write_snapshot

#: Of each bucket: its folder, its number of keys and what the version that wrote it did to them.
_VERSION = "bucket int, folder string, keys long, updated long, added long, changed long"
_VERSION_COLUMNS = [column.split()[0] for column in _VERSION.split(", ")]


class OnlineStore:
    """Versions of a keyed store under ``root``.

    ``buckets`` is used when the first version is written and kept from then on; choose it
    so that one bucket fits a task.  Version 0 is the store to start from (``first``, or empty).
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self._known = {}  # versions never change

    def versions(self) -> list[int]:
        return [n for n, _ in completed_snapshots(self.spark, f"{self.root}/versions")]

    def _folders(self, version: int) -> list:
        if version not in self._known:
            path = snapshot_path(f"{self.root}/versions", version)
            self._known[version] = self.spark.read.schema(_VERSION).parquet(path).collect()
        return self._known[version]

    def _read(self, folders) -> DataFrame:
        schema = SCHEMAS["online_records"]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, version: int | None = None) -> DataFrame:
        """All records of a version, by default the newest; no rows before there is one."""
        versions = self.versions()
        if not versions:
            return self._read([])
        return self._read([r.folder for r in self._folders(versions[-1] if version is None else version) if r.bucket >= 0])

    def _write(self, records: DataFrame, version: int, buckets: int, kept: list) -> None:
        """Write buckets and then the version: those buckets and what ``kept`` names.

        The data folder is new for every attempt: one that failed leaves nothing that is read.
        """
        folder = f"{self.root}/data/{version}-{uuid.uuid4().hex[:12]}"
        (records.withColumn("bucket", self._bucket(buckets)).repartition("bucket")
         .write.partitionBy("bucket").parquet(folder))
        count = lambda change: F.count_if(F.col("change").isin(*change))
        written = (self.spark.read.schema("change string, bucket int").parquet(folder).groupBy("bucket")
                   .agg(F.count("*"), count(["same", "changed", "added"]), count(["added"]), count(["changed"])).collect())
        rows = [(r[0], f"{folder}/bucket={r[0]}", *r[1:]) for r in written]
        # A row without a folder keeps the number of buckets, also of an empty store.
        rows = [Row(*_VERSION_COLUMNS)(*r) for r in [*kept, *rows, (-buckets, "", 0, 0, 0, 0)]]
        write_snapshot(self.spark.createDataFrame(rows, _VERSION).coalesce(1), f"{self.root}/versions", version)
        self._known[version] = rows

    @staticmethod
    def _bucket(buckets: int) -> Column:
        return F.pmod(F.xxhash64("record_key"), F.lit(buckets)).cast("int")

    def start(self, first: DataFrame | None = None) -> None:
        """Write version 0 unless there is a version already."""
        if not self.versions():
            first = self._read([]) if first is None else first
            records = first.select("record_key", "fields", "saved_at", F.lit(None).cast("string").alias("change"))
            self._write(records, 0, self.buckets, [])

    def sync(self, records: DataFrame, saved_at: Column | None = None, version: int | None = None,
             stored: bool = False) -> int:
        """Merge encoded records (see :func:`cardpanel.operators.store.upsert`) into the newest version below
        ``version`` (the next one by default) and return the new version's number.

        A version that stands is not written again, so a repeated batch changes nothing.
        The records are read twice, so they are written to a table first unless they are ``stored`` in one.
        """
        self.start()
        versions = self.versions()
        version = versions[-1] + 1 if version is None else version
        if version in versions:
            return version
        records = records if saved_at is None else records.withColumn("saved", saved_at)
        records = records if stored else materialize(records, "store-records")
        folders = self._folders(max(v for v in versions if v < version))
        buckets = -min(r.bucket for r in folders)
        touched = {r[0] for r in records.select(self._bucket(buckets)).distinct().collect()}
        base = self._read([r.folder for r in folders if r.bucket in touched])
        merged = st.upsert(base, records, None if saved_at is None else F.col("saved"), "change")
        kept = [(r.bucket, r.folder, r.keys, 0, 0, 0) for r in folders if r.bucket >= 0 and r.bucket not in touched]
        self._write(merged, version, buckets, kept)
        if not stored:
            discard(records)
        return version

    def changes(self, version: int) -> dict[str, int]:
        """``keys`` of a version and how many its sync ``updated``, ``added`` and ``changed``."""
        folders = self._folders(version)
        return {name: sum(r[name] for r in folders) for name in ("keys", "updated", "added", "changed")}
