"""Training sets, folds and fits of the default models."""

import numpy as np
import pytest
from cardpanel.operators.features import baseline_features, distinct_labels
from cardpanel.operators.panel import head_rows, select_column_family
from cardpanel.plans.serving import score_loan_requests
from cardpanel.sources.tables import STATEMENTS


class Asked(Exception):
    """Ends a job at its first fit."""


def test_small_panel_operators(spark):
    panel = spark.createDataFrame([(1, 0, 10.0, None, 1), (1, 1, float("nan"), 4.0, 0), (1, 2, 20.0, 6.0, None)], STATEMENTS)
    assert tuple(baseline_features(panel).first()) == (1, 15.0, 5.0)
    assert sorted(map(tuple, distinct_labels(panel).collect())) == [(1, 0), (1, 1)]
    assert [r.month_idx for r in head_rows(panel, 2, "month_idx").collect()] == [0, 1]
    assert select_column_family(panel, "_amt") == ["bill_amt", "pay_amt"]
