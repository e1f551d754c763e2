"""PSI, AUC, decision and store rules on hand-built samples (values made up for the tests)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpanel.functions.columns import APPROVED, REJECTED, credit_decision, psi_status
from cardpanel.operators import drift
from cardpanel.operators import store as st
from cardpanel.operators.windows import rolling_mean, rolling_mean_full
from cardpanel.plans import monitoring
from cardpanel.sources.tables import SCORE_LOG
from tests.frames import rows_into


def values(spark, xs, g="m"):
    return spark.createDataFrame([(g, float(x)) for x in xs], "g string, v double")


def test_bucket_shares_with_repeated_edges(spark):
    edges = spark.createDataFrame([("m", [0.0, 0.0, 1.0, 1.0, 2.0, 2.0])],
                                  "g string, edges array<double>")
    vals = values(spark, [-1, 0, 0, 0, 1, 1, 2, 2, 3])
    b = vals.join(edges, "g").select(drift.bucket_index(F.col("v"), F.col("edges"), 5).alias("b"))
    counts = {r["b"]: r["n"] for r in b.groupBy("b").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert [counts.get(i, 0) for i in range(5)] == [0, 3, 0, 2, 2]
    assert counts[None] == 2


def test_psi_quantile_buckets(spark):
    out = drift.psi_by_group(values(spark, [1, 2, 3, 4]), values(spark, [1, 1, 1, 4]), "v", ["g"],
                             buckets=2).first()
    assert out["psi"] == pytest.approx(0.274653, abs=1e-6)
    out = drift.psi_by_group(values(spark, [1, 2, 3, 4]), values(spark, [9, 9]), "v", ["g"],
                             buckets=2).first()
    assert out["psi"] == pytest.approx(8.515490, abs=1e-6)


def test_psi_of_a_sample_with_itself_is_zero(spark):
    xs = values(spark, [0.1, 0.2, 0.2, 0.5, 0.9, 0.9, 0.9, 0.3])
    assert drift.psi_by_group(xs, xs, "v", ["g"]).first()["psi"] == pytest.approx(0.0, abs=1e-12)


def test_weighted_psi_equals_row_psi(spark):
    e, a = [1, 2, 2, 3, 4, 4, 4, 7], [2, 2, 3, 3, 9, 1]
    rows = drift.psi_by_group(values(spark, e), values(spark, a), "v", ["g"]).first()["psi"]
    cnt = lambda xs: values(spark, xs).groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    weighted = drift.psi_by_group(cnt(e), cnt(a), "v", ["g"], weight="n").first()["psi"]
    assert weighted == pytest.approx(rows, rel=1e-12)


def test_psi_status_labels(spark):
    df = spark.createDataFrame([(0.0999,), (0.1,), (0.25,), (None,)], "p double")
    assert [r[0] for r in df.select(psi_status("p")).collect()] == [
        "GREEN (Stable)", "YELLOW (Minor Drift)", "RED (Major Drift - RETRAIN NEEDED!)", None]


def test_decision(spark):
    df = spark.createDataFrame([(0.4,), (0.4001,), (None,)], "p double")
    assert [r[0] for r in df.select(credit_decision("p")).collect()] == [APPROVED, REJECTED, None]


def test_rolling_means(spark):
    df = spark.createDataFrame([(1, m, float(v)) for m, v in enumerate([10, 20, 30, 40])],
                               "user_id long, month_idx int, bill_amt double")
    a = [r["rolling_mean"] for r in rolling_mean(df, "bill_amt", 3).orderBy("month_idx").collect()]
    b = [r["rolling_mean"] for r in rolling_mean_full(df, "bill_amt", 3).orderBy("month_idx").collect()]
    assert a == [10.0, 15.0, 20.0, 30.0]
    assert b == [None, None, 20.0, 30.0]
    with pytest.raises(ValueError):
        rolling_mean(df, "bill_amt", 0)


def test_rolling_mean_skips_missing(spark):
    df = spark.createDataFrame([(1, 0, 10.0), (1, 1, math.nan), (1, 2, None), (1, 3, 40.0)],
                               "user_id long, month_idx int, bill_amt double")
    a = [r["rolling_mean"] for r in rolling_mean(df, "bill_amt", 2).orderBy("month_idx").collect()]
    assert a == [10.0, 10.0, None, 40.0]


def test_store_upsert_keeps_other_fields_and_keys(spark):
    store = spark.createDataFrame(
        [("customer:7", [("a", "1.0"), ("b", "2.0")], None), ("customer:8", [("a", "5.0")], None)],
        "record_key string, fields array<struct<name:string,value:string>>, saved_at timestamp_ntz")
    upd = spark.createDataFrame([(7, 3)], "user_id long, b int")
    merged = st.upsert(store, st.encode_records(upd, ["b"]))
    rows = {(r["record_key"], r["field"]): r["value"] for r in st.store_rows(merged).collect()}
    assert rows == {("customer:7", "a"): "1.0", ("customer:7", "b"): "3.0", ("customer:8", "a"): "5.0"}


def test_lookup_status(spark):
    store = spark.createDataFrame([("customer:7", [("a", "1.0")])],
                                  "record_key string, fields array<struct<name:string,value:string>>")
    req = spark.createDataFrame([(1, "7"), (2, "8"), (3, ""), (4, None), (5, " 7")],
                                "request_id long, user_id string")
    got = {r["request_id"]: r["status"] for r in st.lookup(req, store).collect()}
    assert got == {1: 200, 2: 404, 3: 400, 4: 400, 5: 404}


def test_lookup_moves_the_id_once_and_returns_it_verbatim(spark):
    store = spark.createDataFrame([("customer:7", [("a", "1.0")]), ("customer:", [("a", "2.0")]), ("7", []), (None, [])],
                                  "record_key string, fields array<struct<name:string,value:string>>")
    rows = [(1, "7", 5), (2, "customer:7", 5), (3, "", 5), (4, None, 5), (5, " é7 ", None), (1, "7", 5)]
    found = st.lookup(spark.createDataFrame(rows, "request_id long, user_id string, n int"), store)
    assert found.columns == ["request_id", "user_id", "n", "fields", "status"]
    assert sorted(map(str, rows)) == sorted(str(tuple(r)[:3]) for r in found.collect())
    assert rows_into(found, "Join") == "struct<request_id:bigint,n:int,_key:string>"


def test_psi_null_without_expected_values_and_daily_groups(spark):
    expected = spark.createDataFrame([("m", 0.1), ("m", 0.2), ("m", 0.3)], "g string, v double")
    actual = spark.createDataFrame([("m", "d1", 0.1), ("m", "d2", 0.3), ("x", "d1", 0.5)],
                                   "g string, day string, v double")
    out = {(r["g"], r["day"]): r for r in
           drift.psi_by_group(expected, actual, "v", ["g"], ["g", "day"]).collect()}
    assert out[("x", "d1")]["psi"] is None and out[("x", "d1")]["actual_rows"] == 1
    assert out[("m", "d1")]["expected_rows"] == 3 and out[("m", "d1")]["psi"] > 0


def test_fixed_width_buckets_hold_the_upper_edge(spark):
    edges = spark.createDataFrame([("m",)], "g string").withColumn("edges", drift.fixed_edges(0.0, 100.0, 10))
    vals = spark.createDataFrame([("m", 0.0), ("m", 9.99), ("m", 10.0), ("m", 100.0), ("m", 100.5), ("m", -1.0)],
                                 "g string, v double")
    got = dict(vals.join(edges, "g").select(
        "v", drift.bucket_index(F.col("v"), F.col("edges"), 10).alias("b")).collect())
    assert got == {0.0: 0, 9.99: 0, 10.0: 1, 100.0: 9, 100.5: None, -1.0: None}


def test_calibration_is_the_least_squares_rising_curve(spark, tmp_path):
    rng = np.random.default_rng(4)
    test = [(i, 1, "a", "test", None, round(p, 1), int(rng.random() < p)) for i, p in enumerate(rng.random(60).tolist())]
    live = [(100 + i, 1, "a", "live", None, p, None) for i, p in enumerate([0.0, 0.05, 0.3, 0.33, 0.77, 1.0, None, float("nan")])]
    other = [(200, 1, "b", "live", None, 0.4, 1), (201, 1, "a", "test", None, None, 1), (202, 1, "a", "test", None, 0.5, None)]
    spark.createDataFrame(test + live + other, SCORE_LOG).write.parquet(str(tmp_path / "score_log.parquet"))
    found = {r.score_id: r.calibrated for r in monitoring.calibrate_live_scores(spark, str(tmp_path)).collect()}
    scores = sorted({r[5] for r in test})
    mean = lambda a, b: np.mean([r[6] for r in test if a <= r[5] <= b])
    fit = [max(min(mean(a, b) for b in scores if b >= x) for a in scores if a <= x) for x in scores]
    want = {r[0]: float(np.interp(r[5], scores, fit)) for r in live[:6]}
    assert found.pop(200) is None and found == pytest.approx(want)
