"""The bucketed online store and its nightly syncs."""

import glob
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardpanel.operators import store as st
from cardpanel.plans.serving import nightly_store_sync
from cardpanel.sources.online_store import OnlineStore
from cardpanel.sources.tables import SCHEMAS, read_table


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def updates(spark, users, value):
    rows = spark.createDataFrame([(u, value, 0.5, None) for u in users],
                                 "user_id long, feat_max_late_streak int, feat_pay_velocity double, critical_utilization_count int")
    return st.encode_records(rows)


def test_a_sync_writes_only_the_buckets_it_touches(spark, tmp_path):
    store = OnlineStore(spark, str(tmp_path / "store"), buckets=8)
    assert store.read().collect() == []
    assert store.sync(updates(spark, range(200), 1)) == 1
    assert store.changes(1) == {"keys": 200, "updated": 200, "added": 200, "changed": 0}
    before = store.read().collect()
    assert store.sync(updates(spark, [7], 2)) == 2
    assert store.changes(2) == {"keys": 200, "updated": 1, "added": 0, "changed": 1}
    assert len(glob.glob(str(tmp_path / "store/data/2-*/bucket=*"))) == 1
    now = {r.record_key: r for r in store.read().collect()}
    assert [r.record_key for r in before if now[r.record_key] != r] == ["customer:7"]
    assert sorted(store.read(1).collect()) == sorted(before)  # an older version stays as it was
    # A repeated batch and an empty one change nothing.
    assert store.sync(updates(spark, [7], 9), version=2) == 2
    assert store.sync(updates(spark, [], 9)) == 3
    assert sorted(store.read().collect()) == sorted(now.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nightly_runs_equal_a_plain_merge(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    store = {r.record_key: {f.name: number(f.value) for f in r.fields} for r in read_table(spark, path, "online_records").collect()}
    days, want = {}, []
    for u in read_table(spark, path, "feature_updates").collect():
        days.setdefault(u.published_at.date(), []).append(u)
    for day in sorted(days):
        best = {}
        for u in days[day]:
            rank = (u.as_of_period, u.published_at, u.update_id)
            best[u.user_id] = max(best.get(u.user_id, (rank, u)), (rank, u), key=lambda x: x[0])
        new = changed = 0
        for user, (_, u) in best.items():
            fields = {f: float(u[f] or 0) for f in st.FEATURE_FIELDS}
            old = store.get(f"customer:{user}")
            new += old is None
            changed += old is not None and any(old.get(f) != v for f, v in fields.items())
            store[f"customer:{user}"] = (old or {}) | fields
        want.append((day, len({u.update_id for u in days[day]}), len(best), new, changed, len(store)))
    assert sorted(map(tuple, nightly_store_sync(spark, path).collect())) == want


def test_a_nightly_run_reads_only_the_updates_of_its_day(spark, tmp_path, monkeypatch):
    at = lambda day, hour: datetime(2026, 6, day, hour)
    rows = [(1, 10, 3, 1, 0.5, None, at(1, 1)), (1, 10, 3, 1, 0.5, None, at(1, 1)),  # delivered twice
            (2, 10, 2, 9, 0.9, 9, at(1, 2)), (3, 11, 1, None, None, None, at(1, 3)),
            (4, 10, 1, 1, 0.5, 0, at(2, 0)),  # an older period, but a later run; the same values
            (5, 11, 1, 2, None, None, at(3, 0)), (6, 12, 1, 0, 0.0, 0, at(3, 23))]
    spark.createDataFrame(rows, SCHEMAS["feature_updates"]).write.parquet(str(tmp_path / "feature_updates.parquet"))
    spark.createDataFrame([("customer:11", [("feat_max_late_streak", "x"), ("other", "1")], at(1, 0)), ("customer:7", [], at(1, 0))],
                          SCHEMAS["online_records"]).write.parquet(str(tmp_path / "online_records.parquet"))
    read, sync = [], OnlineStore.sync

    def watched(self, records, *args, **options):
        read.append({r[0].split("/")[-2] for r in records.select(F.input_file_name()).collect()})
        return sync(self, records, *args, **options)

    monkeypatch.setattr(OnlineStore, "sync", watched)
    assert sorted(map(tuple, nightly_store_sync(spark, str(tmp_path)).collect())) == [
        (date(2026, 6, 1), 3, 2, 1, 1, 3), (date(2026, 6, 2), 1, 1, 0, 0, 3), (date(2026, 6, 3), 2, 2, 1, 1, 4)]
    assert read == [{f"day=2026-06-0{day}"} for day in (1, 2, 3)]
