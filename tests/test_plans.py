"""Plan checks: jobs stay JVM-side and push their filters to the Parquet scan."""

import contextlib
import io

import pytest

from cardpanel.plans import features, monitoring, profiling, quality, rolling, serving

JOBS = [features.feature_engineering_run, features.statements_to_wide, rolling.rolling_mean_bill,
        serving.serve_feature_lookups, serving.score_loan_requests, serving.online_store_sync,
        monitoring.model_stability_check, monitoring.daily_score_drift, profiling.describe_accounts,
        quality.statement_feed_quality]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf_tiny, job):
    text = plan_text(job(spark, sf_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_period_filter_reaches_the_scan(spark, sf_tiny):
    text = plan_text(rolling.rolling_mean_bill(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(month_idx), GreaterThanOrEqual(month_idx,0), LessThanOrEqual(month_idx,11)]" in text


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    text = plan_text(monitoring.model_stability_check(spark, sf_tiny))
    for line in text.splitlines():
        if line.startswith("ReadSchema:"):
            assert "score_id" not in line and "user_id" not in line
