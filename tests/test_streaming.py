"""Streams equal their batch form over several micro-batches, out-of-order files and a restart."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardpanel.plans import features, monitoring, serving
from cardpanel.sources.tables import read_table
from cardpanel.streaming import jobs
from tests.frames import compare_rows


def split_table(src: str, parts: int, reverse: bool = False) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files of consecutive rows under a fresh folder."""
    t = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="cardpanel-stream-src-")
    size = -(-t.num_rows // parts)
    names = []
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for i, k in enumerate(order):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(k * size, size), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return folder, names


def same(a, b):
    return compare_rows(a.columns, [tuple(r) for r in a.collect()],
                        b.columns, [tuple(r) for r in b.select(*a.columns).collect()])


def test_behavioral_features_stream_with_restart(spark, sf_small):
    folder, names = split_table(os.path.join(sf_small, "statements.parquet"), 4, reverse=True)
    src = os.path.join(folder, "live")
    os.makedirs(src)
    work = tempfile.mkdtemp(prefix="cardpanel-stream-work-")
    acc = os.path.join(sf_small, "accounts.parquet")
    for upto in (2, 4):  # stop after two files, restart on the same checkpoint
        for n in names[:upto]:
            t = os.path.join(src, os.path.basename(n))
            if not os.path.exists(t):
                os.link(n, t)
        got = jobs.run_behavioral_features(spark, src, acc, f"{work}/out", f"{work}/ck", max_files=1)
    want = features.feature_engineering_run(spark, sf_small)
    assert not same(got, want)


def test_online_sync_stream_with_restart(spark, sf_small):
    folder, names = split_table(os.path.join(sf_small, "feature_updates.parquet"), 3, reverse=True)
    src = os.path.join(folder, "live")
    os.makedirs(src)
    work = tempfile.mkdtemp(prefix="cardpanel-stream-work-")
    store = os.path.join(sf_small, "online_records.parquet")
    for upto in (1, 3):  # stop after the first file, restart on the same checkpoint
        for n in names[:upto]:
            t = os.path.join(src, os.path.basename(n))
            if not os.path.exists(t):
                os.link(n, t)
        got = jobs.run_online_sync(spark, src, store, f"{work}/out", f"{work}/ck", max_files=1)
    want = serving.online_store_sync(spark, sf_small)
    assert not same(got, want)


def test_request_streams(spark, sf_small):
    folder, names = split_table(os.path.join(sf_small, "loan_requests.parquet"), 3)
    work = tempfile.mkdtemp(prefix="cardpanel-stream-work-")
    store = spark.read.parquet(os.path.join(sf_small, "online_records.parquet"))
    weights = spark.read.parquet(os.path.join(sf_small, "model_weights.parquet"))
    q = jobs.start_score_requests(spark, folder, store, weights, f"{work}/scores", f"{work}/ck1",
                                  max_files=1, available_now=True)
    q.awaitTermination()
    assert not same(spark.read.parquet(f"{work}/scores"), serving.score_loan_requests(spark, sf_small))
    q = jobs.start_lookup_status_counts(spark, folder, store, f"{work}/counts", f"{work}/ck2",
                                        max_files=1, available_now=True)
    q.awaitTermination()
    from cardpanel.streaming.snapshots import latest_snapshot
    got = spark.read.parquet(latest_snapshot(spark, f"{work}/counts/counts"))
    assert not same(got, serving.lookup_status_summary(spark, sf_small))


def test_daily_drift_stream(spark, sf_small):
    folder, names = split_table(os.path.join(sf_small, "score_log.parquet"), 3, reverse=True)
    work = tempfile.mkdtemp(prefix="cardpanel-stream-work-")
    q = jobs.start_daily_score_drift(spark, folder, f"{work}/out", f"{work}/ck", max_files=1,
                                     available_now=True)
    q.awaitTermination()
    from cardpanel.streaming.snapshots import latest_snapshot
    got = spark.read.parquet(latest_snapshot(spark, f"{work}/out/drift"))
    assert not same(got, monitoring.daily_score_drift(spark, sf_small))


def test_late_requests_and_late_retries_count_once(spark, sf_tiny, tmp_path):
    """Requests made up for this test arrive three days late, over a restart between the files."""
    store, weights = read_table(spark, sf_tiny, "online_records"), read_table(spark, sf_tiny, "model_weights")
    sample = read_table(spark, sf_tiny, "loan_requests").limit(1)
    for step, rows in enumerate([[(1, "2026-06-10"), (2, "2026-06-11")], [(3, "2026-06-07"), (1, "2026-06-10"), (4, "2026-06-12"), (4, "2026-06-12")]]):
        times = spark.createDataFrame(rows, "new_id long, day string")
        (sample.crossJoin(times).withColumn("request_id", F.col("new_id")).withColumn("received_at", F.col("day").cast("timestamp_ntz"))
         .select(sample.columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in"))
        for start, out in ((jobs.start_score_requests, "scores"), (jobs.start_lookup_status_counts, "counts")):
            more = (weights,) if out == "scores" else ()
            start(spark, f"{tmp_path}/in", store, *more, f"{tmp_path}/{out}", f"{tmp_path}/check-{out}", available_now=True).awaitTermination()
    assert sorted(r.request_id for r in spark.read.parquet(f"{tmp_path}/scores").collect()) == [1, 2, 3, 4]
    counts = spark.read.parquet(jobs.latest_snapshot(spark, f"{tmp_path}/counts/counts"))
    assert {str(r.day): r.requests for r in counts.collect()} == {f"2026-06-{d}": 1 for d in ("07", "10", "11", "12")}
