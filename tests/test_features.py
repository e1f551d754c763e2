"""Behavioural features on hand-built panels: published vectors and edge cases."""

import math

import pytest

from cardpanel.operators.features import behavioral_features
from cardpanel.operators.panel import clean_histories, histories_from_slots, slot_aggregates
from tests.builders import accounts, flags_to_rows, ratios_to_rows, statements

BIG = 1e12


def run(spark, rows, limits):
    df = behavioral_features(statements(spark, rows), accounts(spark, limits))
    return {r["user_id"]: r for r in df.collect()}


def test_late_streak_vectors(spark):
    flags = {1: [0, 1, 1, 0, 1, 0], 2: [0] * 6, 3: [1] * 6, 4: [1, 0, 1, 0, 1, 0]}
    rows = [r for u, f in flags.items() for r in flags_to_rows(u, f)]
    out = run(spark, rows, {u: BIG for u in flags})
    assert [out[u]["feat_max_late_streak"] for u in (1, 2, 3, 4)] == [2, 0, 6, 1]


def test_velocity_vectors(spark):
    ratios = {1: [0.1, 0.5, 0.9], 2: [0.9, 0.5, 0.1], 3: [0.5] * 3, 4: [0.0] * 3,
              5: [math.nan, 0.5, 0.5], 6: [math.inf, 0.5, 0.5]}
    rows = [r for u, x in ratios.items() for r in ratios_to_rows(u, x)]
    out = run(spark, rows, {u: BIG for u in ratios})
    got = [out[u]["feat_pay_velocity"] for u in range(1, 7)]
    for g, want in zip(got[:4], [0.4, -0.4, 0.0, 0.0]):
        assert g == pytest.approx(want, abs=1e-5)
    assert all(math.isfinite(g) for g in got)
    assert got[4] == pytest.approx(0.25) and got[5] == pytest.approx(0.25)


def test_late_flag_boundaries(spark):
    # (bill, pay) = (1000, 900) on time, (1000, 899) late, (0, 0) and (-50, -500) not late.
    cases = [(1000.0, 900.0, 0), (1000.0, 899.0, 1), (0.0, 0.0, 0), (-50.0, -500.0, 0)]
    rows = [(10 + i, 0, b, p, 0) for i, (b, p, _) in enumerate(cases)]
    out = run(spark, rows, {10 + i: BIG for i in range(4)})
    assert [out[10 + i]["feat_max_late_streak"] for i in range(4)] == [c[2] for c in cases]


def test_gap_breaks_streak_but_unused_period_does_not(spark):
    late_rows = [(1, m, *(1000.0, 0.0), 0) for m in (0, 1, 3, 4, 5)]
    # Another user has period 2, so period 2 is on the axis: the gap breaks the run.
    other = [(2, 2, 1000.0, 1000.0, 0)]
    assert run(spark, late_rows + other, {1: BIG, 2: BIG})[1]["feat_max_late_streak"] == 3
    # Nobody has period 2: it is not on the axis and the run continues.
    assert run(spark, late_rows, {1: BIG})[1]["feat_max_late_streak"] == 5


def test_velocity_edges(spark):
    # Last three periods: (-1, 50) divides by zero -> 0, (99, 50) -> 0.5, (99, 100) -> 1.0.
    rows = [(1, 0, -1.0, 50.0, 0), (1, 1, 99.0, 50.0, 0), (1, 2, 99.0, 100.0, 0)]
    assert run(spark, rows, {1: BIG})[1]["feat_pay_velocity"] == pytest.approx(0.5)
    # Axis 0..5 but the user only has 0..2: the last three axis periods are gaps.
    rows2 = [(1, m, 99.0, 50.0, 0) for m in range(3)] + [(2, m, 99.0, 50.0, 0) for m in range(6)]
    assert run(spark, rows2, {1: BIG, 2: BIG})[1]["feat_pay_velocity"] == 0.0
    # A two-period axis uses -y0 / 2.
    rows3 = [(1, 0, 999.0, 400.0, 0), (1, 1, 999.0, 900.0, 0)]
    assert run(spark, rows3, {1: BIG})[1]["feat_pay_velocity"] == pytest.approx(-0.2)


def test_utilisation_limits(spark):
    rows = [(1, m, b, 0.0, 0) for m, b in enumerate([900.0, 901.0, 2000.0])]
    rows += [(2, m, b, 0.0, 0) for m, b in enumerate([900.0, 901.0, 2000.0])]
    rows += [(3, m, b, 0.0, 0) for m, b in enumerate([900.0, 901.0, 2000.0])]
    rows += [(4, 0, 9000.0, 0.0, 0), (4, 1, 9001.0, 0.0, 0)]
    out = run(spark, rows, {1: 1000.0, 2: 0.0, 3: None})
    assert out[1]["critical_utilization_count"] == 2
    assert out[2]["critical_utilization_count"] == 0
    assert out[3]["critical_utilization_count"] == 0
    assert out[4]["critical_utilization_count"] == 1  # no sheet row: default limit 10,000


def test_repeats_kept_and_conflicts_quarantined(spark):
    rows = [(1, 0, 1000.0, 0.0, 1), (1, 0, 1000.0, 0.0, 1), (1, 1, math.nan, 0.0, 1),
            (1, 1, math.nan, 0.0, 1), (2, 0, 10.0, 0.0, 0), (2, 0, 11.0, 0.0, 0),
            (3, 12, 5.0, 5.0, 0), (3, 0, None, None, None)]
    out = run(spark, rows, {})
    assert set(out) == {1, 3}
    assert out[1]["feat_max_late_streak"] == 1 and out[1]["as_of_period"] == 1
    assert out[3]["as_of_period"] == 0


def test_slot_state_equals_cell_histories(spark):
    rows = [(1, 0, 1000.0, 0.0, 1), (1, 0, 1000.0, 0.0, 1), (1, 3, math.nan, 1.0, None),
            (2, 0, 10.0, 0.0, 0), (2, 0, 11.0, 0.0, 0), (4, 5, None, 3.0, 0), (4, 2, 1.0, 2.0, 1)]
    df = statements(spark, rows)
    a = clean_histories(df)
    b = histories_from_slots(df.where("month_idx between 0 and 11").groupBy("user_id")
                             .agg(*slot_aggregates())).where("clean").drop("clean")
    cols = a.columns
    norm = lambda rs: sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v
                                   for v in r) for r in rs)
    assert norm(a.select(cols).collect()) == norm(b.select(cols).collect())


def test_trailing_periods_shorter_axis(spark):
    from cardpanel.operators.features import trailing_periods
    df = clean_histories(statements(spark, [(1, 0, 5.0, 1.0, 0), (1, 2, math.nan, 1.0, 0)]))
    row = trailing_periods(df, [0, 2], 3).first()
    assert row["bill_last3"] == [5.0, 0.0]
