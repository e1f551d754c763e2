"""Approximate jobs stay within their stated error against exact computations."""

import pytest
from pyspark.sql import functions as F

from cardpanel.plans import monitoring, profiling, serving
from tests.frames import duck


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_quantile_edges_rank_error(spark, sf_small, con):
    got = monitoring.approx_score_quantile_edges(spark, sf_small).collect()
    samples = {}
    for m, p in con.execute("SELECT model_version, probability FROM score_log WHERE sample = 'train' "
                            "AND probability IS NOT NULL AND CAST(probability AS VARCHAR) NOT IN ('nan', '-nan')").fetchall():
        samples.setdefault(m, []).append(p)
    assert {r["model_version"] for r in got} == set(samples)
    for r in got:
        xs, q, e = samples[r["model_version"]], r["q"], r["edge"]
        n = len(xs)
        assert e in xs
        assert sum(x <= e for x in xs) >= (q / 10 - 0.01) * n
        assert sum(x >= e for x in xs) >= (1 - q / 10 - 0.01) * n


def test_approx_describe_quartiles(spark, sf_small, con):
    got = {r["column"]: r for r in profiling.approx_describe_accounts(spark, sf_small).collect()}
    exact = {r["column"]: r for r in profiling.describe_accounts(spark, sf_small).collect()}
    for col, r in got.items():
        for k in ("count", "mean", "min", "max"):
            assert r[k] == pytest.approx(exact[col][k])
        xs = [v for (v,) in con.execute(f'SELECT "{col}" FROM accounts WHERE "{col}" IS NOT NULL').fetchall()]
        n = len(xs)
        for f, k in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert sum(x <= r[k] for x in xs) >= (f - 0.01) * n
            assert sum(x >= r[k] for x in xs) >= (1 - f - 0.01) * n


def test_approx_daily_requesters(spark, sf_small, con):
    exact = dict(con.execute(
        "SELECT CAST(received_at AS DATE), count(DISTINCT user_id) FILTER (WHERE user_id <> '') "
        "FROM loan_requests GROUP BY 1").fetchall())
    reqs = dict(con.execute(
        "SELECT CAST(received_at AS DATE), count(DISTINCT request_id) FROM loan_requests GROUP BY 1").fetchall())
    got = serving.approx_daily_requesters(spark, sf_small).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["day"]]
        assert r["requests"] == reqs[r["day"]]
        assert abs(r["requesters"] - e) <= (2 if e < 40 else 0.05 * e)


def test_binned_auc_close_to_exact(spark, sf_small):
    approx = {r["model_version"]: r for r in monitoring.approx_roc_auc_by_model(spark, sf_small).collect()}
    exact = {r["model_version"]: r for r in monitoring.model_scorecard(spark, sf_small).collect()}
    for m, r in approx.items():
        assert r["n"] == exact[m]["n_test"]
        assert abs(r["auc"] - exact[m]["test_auc"]) <= 0.005


def test_binned_auc_lists_models_without_test_rows(spark, tmp_path):
    spark.createDataFrame(
        [(1, 1, "a", "test", 0.9, 1), (2, 2, "a", "test", 0.2, 0), (3, 3, "b", "train", 0.5, 1)],
        "score_id long, user_id long, model_version string, sample string, probability double, outcome int"
    ).withColumn("scored_at", F.lit("2026-06-01").cast("timestamp_ntz")).write.parquet(str(tmp_path / "score_log.parquet"))
    found = {tuple(r) for r in monitoring.approx_roc_auc_by_model(spark, str(tmp_path)).collect()}
    assert found == {("a", 2, 1.0), ("b", 0, None)}
