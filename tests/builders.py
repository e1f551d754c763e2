"""Small hand-built credit tables for unit tests (values made up for the tests)."""

from __future__ import annotations

import math

from cardpanel.sources.tables import ACCOUNTS, STATEMENTS

LATE = (1000.0, 0.0)      # bill, pay: paid nothing of a positive bill -> late
ON_TIME = (1000.0, 1000.0)


def statements(spark, rows):
    """rows: (user_id, month_idx, bill, pay, is_default)."""
    return spark.createDataFrame(rows, STATEMENTS)


def accounts(spark, limits):
    """limits: {id: limit_bal}; other sheet columns are left null."""
    rows = []
    for uid, lim in limits.items():
        r = [None] * len(ACCOUNTS.fields)
        r[0], r[1] = uid, lim
        rows.append(tuple(r))
    return spark.createDataFrame(rows, ACCOUNTS)


def flags_to_rows(user_id, flags, label=0):
    return [(user_id, m, *(LATE if f else ON_TIME), label) for m, f in enumerate(flags)]


def ratios_to_rows(user_id, ratios, label=0):
    """Bill 999 so that pay / (bill + 1) is the ratio; NaN/Inf ratios become such payments."""
    out = []
    for m, r in enumerate(ratios):
        pay = r * 1000.0 if math.isfinite(r) else r
        out.append((user_id, m, 999.0, pay, label))
    return out
