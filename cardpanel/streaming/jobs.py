"""The streaming jobs.

Every job reads its source folder as a file stream with an explicit schema,
keeps its progress in a checkpoint folder and can be stopped and restarted:
a restart resumes from the checkpoint without loss or double counting.
``run_*`` helpers drain everything available (``availableNow``) and return
the job's current result table; ``start_*`` functions return the running
``StreamingQuery`` for always-on use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpanel.functions.columns import psi_status
from cardpanel.operators import drift
from cardpanel.operators import features as feat
from cardpanel.operators import store as st
from cardpanel.operators.panel import axis_mask, histories_from_slots, slot_aggregates
from cardpanel.session import scratch_path
from cardpanel.sources.online_store import OnlineStore
from cardpanel.sources.tables import SCHEMAS, read_table, table_path
from cardpanel.streaming.snapshots import completed_snapshots, latest_snapshot, path_exists, write_snapshot


def _source(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one file of a folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# -- behavioural features ---------------------------------------------------

def start_behavioral_features(spark: SparkSession, statements_path: str, accounts_path: str,
                              out_root: str, checkpoint: str, max_files: int | None = None,
                              available_now: bool = False) -> StreamingQuery:
    """Keep the feature table current as statement rows arrive.

    A streaming aggregation per user keeps mergeable per-period slots (row
    counts, non-null counts, min and max of each field), so repeats and late
    cycles fold into the state.  Each micro-batch receives the updated users,
    merges them into the latest histories snapshot and writes new histories
    and feature snapshots under ``out_root``.
    """
    accounts = spark.read.schema(SCHEMAS["accounts"]).parquet(accounts_path)
    slots = (_source(spark, statements_path, "statements", max_files)
             .where(F.col("month_idx").between(0, 11))
             .groupBy("user_id").agg(*slot_aggregates()))
    hist_root, feat_root = f"{out_root}/histories", f"{out_root}/features"

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        ses = changed.sparkSession
        new = histories_from_slots(changed)
        prev = latest_snapshot(ses, hist_root, before=batch_id)
        if prev:
            old = ses.read.parquet(prev)
            new = old.join(new.select("user_id"), "user_id", "left_anti").unionByName(new)
        path = write_snapshot(new, hist_root, batch_id)
        hist = ses.read.parquet(path).where("clean").drop("clean")
        hist = feat.attach_limit(hist, feat.account_limits(accounts))
        features = feat.behavioral_columns(hist, axis_mask(hist)).select(*feat.FEATURE_COLUMNS)
        write_snapshot(features, feat_root, batch_id)

    writer = (slots.writeStream.outputMode("update").foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def run_behavioral_features(spark: SparkSession, statements_path: str, accounts_path: str,
                            out_root: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    q = start_behavioral_features(spark, statements_path, accounts_path, out_root, checkpoint,
                                  max_files, available_now=True)
    q.awaitTermination()
    return spark.read.parquet(latest_snapshot(spark, f"{out_root}/features"))


def stream_behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table after streaming the whole statement feed."""
    root = scratch_path(spark, "stream-features")
    return run_behavioral_features(spark, table_path(data_dir, "statements"),
                                   table_path(data_dir, "accounts"), f"{root}/out", f"{root}/checkpoint")


# -- online store sync -------------------------------------------------------

def start_online_sync(spark: SparkSession, updates_path: str, store_path: str, out_root: str,
                      checkpoint: str, max_files: int | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Keep the online store current as published feature rows arrive.

    The stream keeps, per user, the row with the greatest (period, publication
    time, id) in a ``max_by`` aggregation; each micro-batch merges the changed
    users into the newest version of the store (at first ``store_path``) field by
    field and rewrites only the buckets that hold them.
    """
    order = F.struct(*[F.col(c) for c in st.UPDATE_ORDER])
    row = F.struct(*[F.col(c) for c in st.FEATURE_FIELDS])
    latest = (_source(spark, updates_path, "feature_updates", max_files)
              .groupBy("user_id").agg(F.max_by(row, order).alias("_row")))
    OnlineStore(spark, f"{out_root}/store").start(spark.read.schema(SCHEMAS["online_records"]).parquet(store_path))

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        store = OnlineStore(changed.sparkSession, f"{out_root}/store")
        store.sync(st.encode_records(changed.select("user_id", "_row.*")), version=batch_id + 1)

    writer = (latest.writeStream.outputMode("update").foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def run_online_sync(spark: SparkSession, updates_path: str, store_path: str, out_root: str,
                    checkpoint: str, max_files: int | None = None) -> DataFrame:
    q = start_online_sync(spark, updates_path, store_path, out_root, checkpoint, max_files, True)
    q.awaitTermination()
    return st.store_rows(OnlineStore(spark, f"{out_root}/store").read())


def stream_online_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows after streaming every published feature update."""
    root = scratch_path(spark, "stream-store")
    return run_online_sync(spark, table_path(data_dir, "feature_updates"),
                           table_path(data_dir, "online_records"), f"{root}/out", f"{root}/checkpoint")


# -- request scoring and lookup health ---------------------------------------

def _new_requests(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Requests of a batch, client retries dropped, that no earlier batch has handled.

    However late a request or its retry is, it counts once. Ids rise with time, so
    the batch's range of ids lets the scan skip most files of the earlier batches.
    """
    batch = batch.dropDuplicates(["request_id"])
    if earlier is None:
        return batch
    low, high = batch.agg(F.min("request_id"), F.max("request_id")).first()
    known = earlier.where(F.col("request_id").between(low, high)).select("request_id")
    return batch.join(known, "request_id", "left_anti")


def start_score_requests(spark: SparkSession, requests_path: str, store: DataFrame, weights: DataFrame,
                         out_path: str, checkpoint: str, max_files: int | None = None,
                         available_now: bool = False) -> StreamingQuery:
    """Score requests as they arrive and append decisions to ``out_path`` (Parquet).

    A request whose decision is already there is left out, which drops late
    retries and also makes the replay of a batch after a failure harmless.
    """
    from cardpanel.plans.serving import score_requests

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ses = batch.sparkSession
        batch.persist()
        try:
            done = ses.read.schema("request_id long").parquet(out_path) if path_exists(ses, out_path) else None
            new = _new_requests(batch, done)
            score_requests(new, store, weights).select(
                "request_id", "user_id", "status", "probability", "decision").write.mode("append").parquet(out_path)
        finally:
            batch.unpersist()

    writer = (_source(spark, requests_path, "loan_requests", max_files).writeStream
              .foreachBatch(on_batch).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions after streaming the whole request log."""
    root = scratch_path(spark, "stream-scores")
    q = start_score_requests(spark, table_path(data_dir, "loan_requests"),
                             read_table(spark, data_dir, "online_records"),
                             read_table(spark, data_dir, "model_weights"),
                             f"{root}/out", f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def start_lookup_status_counts(spark: SparkSession, requests_path: str, store: DataFrame,
                               out_root: str, checkpoint: str, max_files: int | None = None,
                               available_now: bool = False) -> StreamingQuery:
    """Per-day, per-status lookup counts kept current as requests arrive.

    Each micro-batch's new requests are counted by day and status and added to
    the previous counts snapshot; a late request lands in its own day. The ids
    counted by each batch are kept beside the counts.
    """
    root, ids_root = f"{out_root}/counts", f"{out_root}/requests"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ses = batch.sparkSession
        batch.persist()
        try:
            earlier = [path for k, path in completed_snapshots(ses, ids_root) if k < batch_id]
            new = _new_requests(batch, ses.read.parquet(*earlier) if earlier else None).persist()
            write_snapshot(new.select("request_id"), ids_root, batch_id)
            counts = (st.lookup(new, store).groupBy(F.to_date("received_at").alias("day"), "status")
                      .agg(F.count(F.lit(1)).alias("requests")))
            prev = latest_snapshot(ses, root, before=batch_id)
            if prev:
                counts = (ses.read.parquet(prev).unionByName(counts)
                          .groupBy("day", "status").agg(F.sum("requests").alias("requests")))
            write_snapshot(counts, root, batch_id)
            new.unpersist()
        finally:
            batch.unpersist()

    writer = (_source(spark, requests_path, "loan_requests", max_files).writeStream
              .foreachBatch(on_batch).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def stream_lookup_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup counts per day and status after streaming the whole request log."""
    root = scratch_path(spark, "stream-lookups")
    q = start_lookup_status_counts(spark, table_path(data_dir, "loan_requests"),
                                   read_table(spark, data_dir, "online_records"),
                                   f"{root}/out", f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(latest_snapshot(spark, f"{root}/out/counts")) \
        .select("day", "status", F.col("requests").cast("bigint"))


# -- daily score drift --------------------------------------------------------

def daily_drift_from_counts(counts: DataFrame) -> DataFrame:
    """Daily live PSI per model from ``(model_version, sample, day, probability, n)`` counts."""
    train = counts.where(F.col("sample") == "train")
    live = counts.where(F.col("sample") == "live")
    psi = drift.psi_by_group(train, live, "probability", ["model_version"],
                             ["model_version", "day"], weight="n")
    return psi.select("model_version", "day", F.col("actual_rows").cast("bigint").alias("rows"),
                      "psi", psi_status("psi").alias("status"))


def start_daily_score_drift(spark: SparkSession, score_log_path: str, out_root: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Daily drift of live scores kept current as the score log arrives.

    The stream keeps counts per (model, sample, day, probability) in
    complete mode; each micro-batch recomputes every day's PSI against all
    training scores seen so far and writes a snapshot.
    """
    counts = (_source(spark, score_log_path, "score_log", max_files)
              .where(F.col("probability").isNotNull() & ~F.isnan("probability")
                     & F.col("sample").isin("train", "live"))
              .groupBy("model_version", "sample", F.to_date("scored_at").alias("day"), "probability")
              .agg(F.count(F.lit(1)).alias("n")))
    root = f"{out_root}/drift"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(daily_drift_from_counts(batch), root, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def stream_daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily live-score PSI after streaming the whole score log."""
    root = scratch_path(spark, "stream-drift")
    q = start_daily_score_drift(spark, table_path(data_dir, "score_log"), f"{root}/out",
                                f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(latest_snapshot(spark, f"{root}/out/drift"))
