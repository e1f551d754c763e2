"""Data-quality reports of the feeds: what the jobs reject, repair or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpanel.operators.panel import MAX_PERIOD, statement_cells
from cardpanel.sources.tables import read_table

SHEET_LABEL = "default_payment_next_month"


def _checks(row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row report into ``check, value`` rows."""
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("value")) for n in names])))


def statement_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the statement feed's defects, one row per check."""
    s = read_table(spark, data_dir, "statements")
    bill, pay = F.col("bill_amt"), F.col("pay_amt")
    head = s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("month_idx") < 0) | (F.col("month_idx") > MAX_PERIOD)).alias("bad_period_rows"),
        F.count_if(bill.isNull()).alias("null_bill"), F.count_if(F.isnan(bill)).alias("nan_bill"),
        F.count_if(pay.isNull()).alias("null_pay"), F.count_if(F.isnan(pay)).alias("nan_pay"),
        F.count_if(F.col("is_default").isNull()).alias("null_label_rows"))
    distinct_rows = s.dropDuplicates().select(F.count(F.lit(1))).scalar()
    conflicting = statement_cells(s).select(F.count_if(~F.col("single"))).scalar()
    per_user = s.groupBy("user_id").agg(F.min("is_default").alias("lo"), F.max("is_default").alias("hi"))
    users = per_user.agg(F.count(F.lit(1)).alias("users"),
                         F.count_if((F.col("lo") == 0) & (F.col("hi") == 1)).alias("cl"))
    row = head.select("*", (F.col("rows") - distinct_rows).alias("repeat_rows"),
                      conflicting.alias("conflicting_pairs"),
                      users.select("cl").scalar().alias("conflicting_label_users"),
                      users.select("users").scalar().alias("users"))
    return _checks(row, ["rows", "bad_period_rows", "repeat_rows", "conflicting_pairs", "null_bill",
                         "nan_bill", "null_pay", "nan_pay", "null_label_rows",
                         "conflicting_label_users", "users"])


def feature_update_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of redeliveries, recomputations, conflicts, late rows and nulls."""
    raw = read_table(spark, data_dir, "feature_updates")
    upd = raw.dropDuplicates(["update_id"])
    pairs = upd.groupBy("user_id", "as_of_period").agg(F.count(F.lit(1)).alias("n"))
    instants = (upd.groupBy("user_id", "as_of_period", "published_at").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("user_id", "as_of_period").distinct())
    # Late: an earlier publication of the same user already carried a newer period.
    # The running maximum is split by day: within a (user, day) partition for
    # the same day, plus the maximum of earlier days from a small per-day
    # table, so a hot user's publications are not ordered in one task.
    per_instant = (upd.groupBy("user_id", "published_at").agg(F.max("as_of_period").alias("p"))
                   .withColumn("day", F.to_date("published_at")))
    same_day = Window.partitionBy("user_id", "day").orderBy("published_at") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_instant.groupBy("user_id", "day").agg(F.max("p").alias("dmax"))
    earlier_days = Window.partitionBy("user_id").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("before", F.max("dmax").over(earlier_days)).drop("dmax")
    prior = (per_instant.withColumn("today", F.max("p").over(same_day))
             .join(per_day, ["user_id", "day"], "inner")
             .select("user_id", "published_at", F.greatest("today", "before").alias("prior_max")))
    late = (upd.join(prior, ["user_id", "published_at"], "inner")
            .select(F.count_if(F.col("as_of_period") < F.col("prior_max"))).scalar())
    head = upd.agg(
        F.count(F.lit(1)).alias("distinct_updates"),
        F.count_if(F.col("feat_max_late_streak").isNull()).alias("null_streak"),
        F.count_if(F.col("feat_pay_velocity").isNull()).alias("null_velocity"),
        F.count_if(F.col("critical_utilization_count").isNull()).alias("null_utilization"),
        F.count_distinct("user_id").alias("users"))
    row = head.select(
        "*", raw.select(F.count(F.lit(1))).scalar().alias("rows"),
        pairs.select(F.count_if(F.col("n") > 1)).scalar().alias("recomputed_pairs"),
        instants.select(F.count(F.lit(1))).scalar().alias("same_instant_pairs"),
        late.alias("late_rows"))
    row = row.withColumn("redelivered_rows", F.col("rows") - F.col("distinct_updates"))
    return _checks(row, ["rows", "redelivered_rows", "recomputed_pairs", "same_instant_pairs",
                         "late_rows", "null_streak", "null_velocity", "null_utilization", "users"])


def sheet_quarantine(accounts: DataFrame, label: str = SHEET_LABEL) -> DataFrame:
    """Ids the sheet ingest must hold back: ``id, reason, rows``.

    ``conflicting_rows`` when the id has two or more different rows (exact
    repeats count once), else ``bad_label`` when its label is null or not 0/1.
    """
    distinct_rows = accounts.dropDuplicates()
    per_id = distinct_rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(label).alias("_label"))
    reason = (F.when(F.col("rows") > 1, "conflicting_rows")
              .when(F.col("_label").isNull() | ~F.col("_label").isin(0, 1), "bad_label"))
    return per_id.select("id", reason.alias("reason"), "rows").where(F.col("reason").isNotNull())


def account_sheet_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sheet ids with the reason and their number of different rows."""
    return sheet_quarantine(read_table(spark, data_dir, "accounts"))
