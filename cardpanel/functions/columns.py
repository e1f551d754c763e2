"""Scalar column expressions of the credit model.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decision labels and the default cut-off of the loan decision.
APPROVED = "LOAN APPROVED (Safe Risk)"
REJECTED = "LOAN REJECTED (High Risk)"
DECISION_THRESHOLD = 0.4

# Drift status labels and their PSI thresholds.
PSI_GREEN = "GREEN (Stable)"
PSI_YELLOW = "YELLOW (Minor Drift)"
PSI_RED = "RED (Major Drift - RETRAIN NEEDED!)"
PSI_GREEN_BELOW = 0.1
PSI_YELLOW_BELOW = 0.25

# Late payment: paid more than this much below the bill.
LATE_TOLERANCE = 100.0
# Added to the bill before dividing, so a zero bill gives a finite ratio.
RATIO_EPSILON = 1.0
# A period counts as critical when the bill is above this share of the limit.
CRITICAL_SHARE = 0.9
# Limit assumed for a user with no row in the account sheet.
DEFAULT_LIMIT = 10000.0
# Key prefix of the online store.
STORE_KEY_PREFIX = "customer:"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """A finite number as a double, anything else as null."""
    c = col_of(c).cast("double")
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def finite_or_zero(c) -> Column:
    """NULL, NaN and +/-Infinity become 0.0; finite values pass through."""
    c = col_of(c).cast("double")
    return (F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0))
            .otherwise(c))


def present_or_zero(c) -> Column:
    """NULL and NaN become 0.0 (gaps and missing amounts of the dense panel)."""
    c = col_of(c)
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def late_flag(bill, pay, tolerance: float = LATE_TOLERANCE) -> Column:
    """1 when the payment fell more than ``tolerance`` short of a positive bill."""
    bill, pay = col_of(bill), col_of(pay)
    return F.when((pay < bill - F.lit(tolerance)) & (bill > 0), 1).otherwise(0)


def payment_ratio(bill, pay, epsilon: float = RATIO_EPSILON) -> Column:
    """pay / (bill + epsilon), with a zero divisor or any non-finite result as 0."""
    return finite_or_zero(F.try_divide(col_of(pay), col_of(bill) + F.lit(epsilon)))


def credit_decision(probability, threshold: float = DECISION_THRESHOLD) -> Column:
    """Reject above the threshold, approve otherwise; no score gives no decision."""
    p = col_of(probability)
    return (F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
            .when(p > F.lit(threshold), F.lit(REJECTED))
            .otherwise(F.lit(APPROVED)))


def psi_status(psi) -> Column:
    """Traffic-light status of a Population Stability Index."""
    p = col_of(psi)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < F.lit(PSI_GREEN_BELOW), F.lit(PSI_GREEN))
            .when(p < F.lit(PSI_YELLOW_BELOW), F.lit(PSI_YELLOW))
            .otherwise(F.lit(PSI_RED)))


def decimal_text(c) -> Column:
    """A number as stored in the online store: decimal text of a double ("2.0")."""
    return col_of(c).cast("double").cast("string")


def store_key(user_id) -> Column:
    return F.concat(F.lit(STORE_KEY_PREFIX), col_of(user_id).cast("string"))


def logistic(z) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(z)))
