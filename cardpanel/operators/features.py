"""Behavioural and magnitude features per user.

The three behavioural features are evaluated on each user's dense history
over the shared period axis (the periods any kept user has): gaps, nulls and
NaN count as 0, so a gap breaks a late streak but a period nobody has does
not.  All features are higher-order array expressions over a row of at most
twelve cells; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpanel.functions.columns import (CRITICAL_SHARE, DEFAULT_LIMIT, LATE_TOLERANCE,
                                         RATIO_EPSILON, late_flag, payment_ratio, present_or_zero)
from cardpanel.session import materialize
from cardpanel.operators.panel import (MAX_PERIOD, axis_array, axis_mask, clean_histories,
                                       statement_cells, user_histories, valid_periods)

BEHAVIOR_FEATURES = ["feat_max_late_streak", "feat_pay_velocity", "critical_utilization_count"]
MAGNITUDE_FEATURES = ["mean_bill_amt", "max_bill_amt", "mean_pay_amt", "sum_pay_amt"]
HYBRID_FEATURES = BEHAVIOR_FEATURES + MAGNITUDE_FEATURES
BASELINE_FEATURES = ["mean_bill", "mean_pay"]
FEATURE_COLUMNS = ["user_id"] + BEHAVIOR_FEATURES + ["as_of_period"]


def account_limits(accounts: DataFrame) -> DataFrame:
    """One limit per account id: the largest non-null ``limit_bal`` (null if none).

    ``has_account`` marks ids present in the sheet, so a join can tell an
    absent user (default limit) from a present one with no usable limit.
    """
    return (accounts.groupBy(F.col("id").alias("user_id"))
            .agg(F.max("limit_bal").alias("limit_bal"))
            .withColumn("has_account", F.lit(True)))


def attach_limit(users: DataFrame, limits: DataFrame, default: float = DEFAULT_LIMIT) -> DataFrame:
    """Left-join the limit; users absent from the sheet get ``default``.

    No broadcast is forced: limits grow with the user base, and adaptive
    execution picks a broadcast only when the runtime size allows it.
    """
    j = users.join(limits, "user_id", "left")
    return (j.withColumn("limit_bal",
                         F.when(F.col("has_account").isNull(), F.lit(default))
                          .otherwise(F.col("limit_bal")))
            .drop("has_account"))


def _dense(prefix: str, axis: Column, max_period: int) -> Column:
    values = F.array(*[present_or_zero(f"{prefix}_m{k}") for k in range(max_period + 1)])
    return F.transform(axis, lambda m: F.get(values, m))


def trailing_periods(histories: DataFrame, periods: Sequence[int], n: int = 3,
                     prefix: str = "bill") -> DataFrame:
    """The last ``n`` periods of the axis ``periods`` as an array, gaps and missing as 0.

    The periods are sliced on the driver (a short list), so an axis shorter
    than ``n`` simply gives a shorter array.
    """
    last = sorted(periods)[-n:]
    return histories.withColumn(f"{prefix}_last{n}",
                                F.array(*[present_or_zero(f"{prefix}_m{k}") for k in last]))


def behavioral_columns(histories: DataFrame, mask: Column, max_period: int = MAX_PERIOD,
                       tolerance: float = LATE_TOLERANCE, epsilon: float = RATIO_EPSILON,
                       share: float = CRITICAL_SHARE) -> DataFrame:
    """Add the three behavioural features to histories that carry ``limit_bal``."""
    axis = axis_array("_axis_mask", max_period)
    h = histories.withColumn("_axis_mask", mask)
    h = h.withColumns({"_b": _dense("bill", axis, max_period),
                               "_p": _dense("pay", axis, max_period)})
    streak = F.expr(
        f"aggregate(zip_with(_b, _p, (x, y) -> y < x - {tolerance!r}D AND x > 0D),"
        " named_struct('cur', 0, 'best', 0),"
        " (acc, late) -> IF(late, named_struct('cur', acc.cur + 1,"
        " 'best', greatest(acc.best, acc.cur + 1)), named_struct('cur', 0, 'best', acc.best)),"
        " acc -> acc.best)")
    ratios = F.expr(
        f"transform(zip_with(_b, _p, (x, y) -> try_divide(y, x + {epsilon!r}D)),"
        " r -> IF(r IS NULL OR isnan(r) OR abs(r) = double('inf'), 0D, r))")
    h = h.withColumn("_r", ratios)
    velocity = F.expr(
        "CASE WHEN size(_r) >= 3 THEN (element_at(_r, -1) - element_at(_r, -3)) / 2D"
        " ELSE -try_element_at(_r, 1) / 2D END + 0D")
    lim = F.col("limit_bal")
    critical = (F.when(lim.isNull() | (lim == 0), F.lit(0))
                .otherwise(F.size(F.filter("_b", lambda x: x > F.lit(share) * lim))))
    return (h.withColumns({"feat_max_late_streak": streak.cast("int"),
                           "feat_pay_velocity": velocity.cast("double"),
                           "critical_utilization_count": critical.cast("int")})
            .drop("_b", "_p", "_r", "_axis_mask"))


def behavioral_features(statements: DataFrame, accounts: DataFrame,
                        max_period: int = MAX_PERIOD, **params) -> DataFrame:
    """The feature table: one row per kept user of the statement feed.

    Columns ``user_id, feat_max_late_streak, feat_pay_velocity,
    critical_utilization_count, as_of_period``.  The feed is shuffled once on
    the user (after a map-side fold of each cycle), the limits once on the
    account id; the join then needs no further exchange.
    """
    hist = materialize(clean_histories(statements, max_period), "histories")
    hist = attach_limit(hist, account_limits(accounts))
    out = behavioral_columns(hist, axis_mask(hist), max_period, **params)
    return out.select(*FEATURE_COLUMNS)


def _cycle_features(histories: DataFrame, axis: int, cycles: Sequence[int], max_period: int) -> DataFrame:
    """The features after each of ``cycles`` from one scan over the periods in the bit mask ``axis``.

    The scan keeps the longest streak and the critical periods so far; the rest is a lookup.
    """
    periods = [m for m in range(max_period + 1) if axis >> m & 1]
    h = histories.withColumn("_axis", F.array(*map(F.lit, periods)))
    h = h.withColumns({"_b": _dense("bill", F.col("_axis"), max_period), "_p": _dense("pay", F.col("_axis"), max_period)})
    h = h.withColumns({
        "_late": F.zip_with("_b", "_p", lambda b, p: late_flag(b, p)), "_r": F.zip_with("_b", "_p", lambda b, p: payment_ratio(b, p)),
        "_high": F.transform("_b", lambda b: F.coalesce(
            ((b > CRITICAL_SHARE * F.col("limit_bal")) & (F.col("limit_bal") != 0)).cast("int"), F.lit(0)))})
    h = h.withColumn("_after", F.expr(
        "aggregate(arrays_zip(_late, _high), named_struct('streak', 0, 'best', 0, 'critical', 0,"
        " 'all', cast(array() as array<struct<best: int, critical: int>>)), (a, x) -> named_struct("
        "'streak', IF(x._late = 1, a.streak + 1, 0), 'best', greatest(a.best, IF(x._late = 1, a.streak + 1, 0)),"
        " 'critical', a.critical + x._high, 'all', concat(a.all, array(named_struct("
        "'best', greatest(a.best, IF(x._late = 1, a.streak + 1, 0)), 'critical', a.critical + x._high)))), a -> a.all)"))
    rows = []
    for cycle in cycles:
        seen = F.col("period_mask").bitwiseAND((2 << cycle) - 1)
        last = sum(m <= cycle for m in periods) - 1
        ratio = lambda k: F.get("_r", F.lit(k))
        velocity = (ratio(last) - ratio(last - 2)) / 2 if last >= 2 else -ratio(0) / 2
        rows.append(F.when((seen > 0) & (F.coalesce("first_conflict", F.lit(max_period + 1)) > cycle), F.struct(
            F.lit(cycle).alias("run_period"), F.get("_after", F.lit(last))["best"].alias("feat_max_late_streak"),
            (velocity + 0.0).alias("feat_pay_velocity"), F.get("_after", F.lit(last))["critical"].alias("critical_utilization_count"),
            (F.length(F.bin(seen)) - 1).alias("as_of_period"))))
    return h.select("user_id", F.inline(F.array_compact(F.array(*rows)))).select("run_period", *FEATURE_COLUMNS)


def feature_history(statements: DataFrame, accounts: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """The feature table as each cycle's run would have made it: ``run_period`` and its columns.

    Equal, for each period p, to :func:`behavioral_features` over the rows of periods 0 to p, but the
    feed is read and shuffled once. A user is absent from the first period with conflicting rows
    on. The shared axis of p holds the periods that users kept until p have; cycles
    whose axes continue each other, as a rule all, come from the same scan.
    """
    conflict = F.min(F.when(~F.col("single"), F.col("month_idx"))).alias("first_conflict")
    hist = materialize(user_histories(statement_cells(statements, max_period), max_period + 1, [conflict]), "histories")
    kept = F.coalesce("first_conflict", F.lit(max_period + 1))
    masks = hist.agg(*[F.coalesce(F.bit_or(F.when(kept > p, F.col("period_mask").bitwiseAND((2 << p) - 1))), F.lit(0))
                       for p in range(max_period + 1)]).first()
    scans = []
    for p in range(max_period, -1, -1):
        if not scans or scans[-1][0] & ((2 << p) - 1) != masks[p]:
            scans.append((masks[p], []))
        scans[-1][1].append(p)
    hist = attach_limit(hist, account_limits(accounts))
    return reduce(DataFrame.unionByName, [_cycle_features(hist, axis, cycles, max_period) for axis, cycles in scans])


def roll_rates(histories: DataFrame, axis: int, max_period: int = MAX_PERIOD) -> DataFrame:
    """``month_idx, streak, users, rolled, roll_rate`` over the periods in the bit mask ``axis``.

    ``users`` have rows in the period and in the next; ``rolled`` of them are late in the next.
    """
    periods = [m for m in range(max_period + 1) if axis >> m & 1]
    h = histories.withColumn("_axis", F.array(*map(F.lit, periods)).cast("array<int>"))
    h = h.withColumn("_late", F.zip_with(_dense("bill", F.col("_axis"), max_period), _dense("pay", F.col("_axis"), max_period),
                                         lambda b, p: late_flag(b, p)))
    h = h.withColumn("_streaks", F.aggregate("_late", F.array().cast("array<int>"), lambda streaks, late: F.concat(
        streaks, F.array(F.when(late == 1, F.coalesce(F.try_element_at(streaks, F.lit(-1)), F.lit(0)) + 1).otherwise(0)))))
    has = lambda m: F.col("period_mask").bitwiseAND(1 << m) != 0
    steps = F.array(*[F.when(has(m) & has(after), F.struct(
        F.lit(m).alias("month_idx"), F.get("_streaks", F.lit(k)).alias("streak"), F.get("_late", F.lit(k + 1)).alias("late")))
        for k, (m, after) in enumerate(zip(periods, periods[1:]))])
    return (h.select(F.inline(F.array_compact(steps.cast("array<struct<month_idx: int, streak: int, late: int>>"))))
            .groupBy("month_idx", "streak").agg(F.count(F.lit(1)).alias("users"), F.sum("late").alias("rolled"))
            .withColumn("roll_rate", F.col("rolled") / F.col("users")))


def magnitude_features(panel: DataFrame) -> DataFrame:
    """``mean_bill_amt, max_bill_amt, mean_pay_amt, sum_pay_amt`` per user.

    Null and NaN amounts are skipped; ``sum_pay_amt`` is 0 without payments.
    The panel must hold one row per ``(user_id, month_idx)``.
    """
    bill = F.nanvl(F.col("bill_amt"), F.lit(None).cast("double"))
    pay = F.nanvl(F.col("pay_amt"), F.lit(None).cast("double"))
    return panel.groupBy("user_id").agg(
        F.avg(bill).alias("mean_bill_amt"), F.max(bill).alias("max_bill_amt"),
        F.avg(pay).alias("mean_pay_amt"), F.coalesce(F.sum(pay), F.lit(0.0)).alias("sum_pay_amt"))


def baseline_features(panel: DataFrame) -> DataFrame:
    """``mean_bill`` and ``mean_pay`` per user, skipping null and NaN amounts."""
    bill = F.nanvl(F.col("bill_amt"), F.lit(None).cast("double"))
    pay = F.nanvl(F.col("pay_amt"), F.lit(None).cast("double"))
    return panel.groupBy("user_id").agg(F.avg(bill).alias("mean_bill"),
                                        F.avg(pay).alias("mean_pay"))


def history_magnitudes(histories: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """Magnitude features straight from the pivoted histories (no second shuffle)."""
    def present(prefix):
        return F.filter(F.array(*[F.col(f"{prefix}_m{k}") for k in range(max_period + 1)]),
                        lambda v: v.isNotNull() & ~F.isnan(v))
    h = histories.withColumns({"_bv": present("bill"), "_pv": present("pay")})
    def mean(c):
        return F.when(F.size(c) > 0, F.aggregate(c, F.lit(0.0), lambda a, v: a + v) / F.size(c))
    return (h.withColumns({
        "mean_bill_amt": mean("_bv"),
        "max_bill_amt": F.array_max("_bv"),
        "mean_pay_amt": mean("_pv"),
        "sum_pay_amt": F.aggregate("_pv", F.lit(0.0), lambda a, v: a + v)})
        .drop("_bv", "_pv"))


def first_labels(statements: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """One label per user: the label of the smallest period that has one.

    When that period holds both labels the user counts as a default (1).
    """
    cells = statement_cells(statements, max_period)
    return (cells.where(F.col("label_hi").isNotNull())
            .groupBy("user_id")
            .agg(F.min_by("label_hi", "month_idx").cast("int").alias("is_default")))


def distinct_labels(statements: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """Every distinct ``(user_id, is_default)`` pair with a non-null label.

    A user whose rows disagree appears twice, and fans out any join on it.
    """
    return (valid_periods(statements, max_period)
            .where(F.col("is_default").isNotNull())
            .select("user_id", F.col("is_default").cast("int").alias("is_default"))
            .distinct())


def latest_label_join(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach labels and drop unlabelled users (inner join on the user)."""
    return features.join(labels, "user_id", "inner")
