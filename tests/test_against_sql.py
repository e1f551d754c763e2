"""Every job with a portable SQL statement matches it on DuckDB at sf0.01."""

import pytest

from cardpanel.plans import (features, ingest, monitoring, policy, profiling, quality, reference_sql,
                             rolling, serving)
from tests.frames import compare_query, duck

JOBS = {
    "behavioral_features": features.feature_engineering_run,
    "statements_to_wide": features.statements_to_wide,
    "limit_coverage_report": features.limit_coverage_report,
    "conflicting_label_users": features.conflicting_label_users,
    "feature_value_distribution": features.feature_value_distribution,
    "default_rate_by_streak": features.default_rate_by_streak,
    "ingest_account_sheet": ingest.ingest_account_sheet,
    "account_sheet_quarantine": quality.account_sheet_quarantine,
    "statement_feed_quality": quality.statement_feed_quality,
    "feature_update_quality": quality.feature_update_quality,
    "rolling_mean_bill": rolling.rolling_mean_bill,
    "rolling_mean_full_window": rolling.rolling_mean_full_window,
    "online_store_sync": serving.online_store_sync,
    "features_as_of_period": serving.features_as_of_period,
    "serve_feature_lookups": serving.serve_feature_lookups,
    "lookup_status_summary": serving.lookup_status_summary,
    "lookup_miss_breakdown": serving.lookup_miss_breakdown,
    "top_requested_users": serving.top_requested_users,
    "score_loan_requests": serving.score_loan_requests,
    "daily_decision_summary": serving.daily_decision_summary,
    "score_all_users": serving.score_all_users,
    "replay_request_decisions": serving.replay_request_decisions,
    "reconcile_feature_stores": serving.reconcile_feature_stores,
    "explain_rejections": serving.explain_rejections,
    "model_swap_sets": policy.model_swap_sets,
    "fair_lending_audit": policy.fair_lending_audit,
    "delinquency_roll_rates": features.delinquency_roll_rates,
    "auc_uplift_significance": monitoring.auc_uplift_significance,
    "approval_threshold_curve": monitoring.approval_threshold_curve,
    "model_stability_check": monitoring.model_stability_check,
    "daily_score_drift": monitoring.daily_score_drift,
    "feature_drift_report": monitoring.feature_drift_report,
    "score_psi_fixed_width": monitoring.score_psi_fixed_width,
    "model_scorecard": monitoring.model_scorecard,
    "auc_uplift_leaderboard": monitoring.auc_uplift_leaderboard,
    "describe_accounts": profiling.describe_accounts,
    "null_counts_accounts": profiling.null_counts_accounts,
    "zero_heavy_columns": profiling.zero_heavy_columns,
    "default_class_shares": profiling.default_class_shares,
    "account_row_stats": profiling.account_row_stats,
    "box_stats_by_class": profiling.box_stats_by_class,
    "account_correlations": profiling.account_correlations,
}


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf_small, con, name):
    problems = compare_query(JOBS[name](spark, sf_small), con, reference_sql(name))
    assert not problems, problems


@pytest.mark.parametrize("name", ["behavioral_features", "serve_feature_lookups",
                                  "model_stability_check", "describe_accounts"])
def test_job_matches_sql_smallest_scale(spark, sf_tiny, name):
    problems = compare_query(JOBS[name](spark, sf_tiny), duck(sf_tiny), reference_sql(name))
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    problems = compare_query(JOBS[name](spark, odd), duck(odd), reference_sql(name))
    assert not problems, problems
