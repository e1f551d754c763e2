"""The history of features, and requests replayed against a store that changes."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardpanel.operators import features as feat
from cardpanel.operators.store import updates_as_of
from cardpanel.sources.tables import SCHEMAS, read_table
from tests.frames import rows_into


def runs(spark, statements, accounts):
    """Each period's run on its own."""
    found = set()
    for p in range(12):
        table = feat.behavioral_features(statements.where(F.col("month_idx") <= p), accounts)
        found |= {(p, *r) for r in table.select(*feat.FEATURE_COLUMNS).collect()}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_run_per_period(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tables = read_table(spark, path, "statements"), read_table(spark, path, "accounts")
    assert {tuple(r) for r in feat.feature_history(*tables).collect()} == runs(spark, *tables)


def test_a_period_leaves_the_axis_with_its_only_user(spark):
    """User 2 alone has period 1 and conflicts in period 3, so later axes lack period 1."""
    rows = [(1, m, 1000.0, 10.0 * m, 0) for m in (0, 2, 3, 4)] + [(2, m, 1000.0, 5.0, 1) for m in (0, 1, 2, 3)]
    statements = spark.createDataFrame([*rows, (2, 3, 7.0, 5.0, 1), (3, 4, None, 5.0, None)], SCHEMAS["statements"])
    accounts = spark.createDataFrame([], SCHEMAS["accounts"])
    found = {tuple(r) for r in feat.feature_history(statements, accounts).collect()}
    assert found == runs(spark, statements, accounts)
    assert feat.feature_history(statements.limit(0), accounts).collect() == []


def test_updates_as_of_equal_a_plain_search(spark):
    start = datetime(2026, 6, 1)
    at = lambda minutes: start + timedelta(minutes=minutes)
    updates = [(i, i % 3, (i * 7) % 5, i, float(i), None, at((i * 37) % 400)) for i in range(60)]
    updates += updates[:5]
    asked = [(i, str(i % 4) if i % 9 else None, at((i * 53) % 420)) for i in range(80)] + [(90, "1", updates[1][6]), (91, " 1", at(999))]
    requests = spark.createDataFrame(asked, "request_id long, user_id string, received_at timestamp_ntz")
    published = spark.createDataFrame(updates, SCHEMAS["feature_updates"])
    want = {}
    for i, user, time in asked:
        seen = [(u[2], u[6], u[0]) for u in updates if str(u[1]) == user and u[6] <= time]
        want[i] = max(seen)[2] if seen else None
    for seconds in (60, 3600, 10 ** 9):
        found = updates_as_of(requests, published, seconds)
        assert found.columns == ["request_id", "user_id", "received_at", "update"]
        assert {r.request_id: r.update and r.update.update_id for r in found.collect()} == want


def test_updates_as_of_move_only_columns_in_use(spark):
    at = datetime(2026, 6, 1)
    rows = [(1, "1", at, 5, 0.5), (1, "1", at, 5, 0.5), (2, None, None, None, None), (3, "", at, 7, None)]
    requests = spark.createDataFrame(rows, "request_id long, user_id string, received_at timestamp_ntz, marriage int, amount double")
    updates = spark.createDataFrame([(9, 1, 3, None, 0.5, 2, at)], SCHEMAS["feature_updates"])
    found = updates_as_of(requests, updates)
    assert found.columns == [*requests.columns, "update"]
    assert sorted(map(str, ((*r[:5], r.update and r.update.update_id) for r in found.collect()))) == sorted(
        str((*r, 9 if r[0] == 1 else None)) for r in rows)
    assert "marriage" not in rows_into(found.select("request_id", "amount", "update"), "Window")
