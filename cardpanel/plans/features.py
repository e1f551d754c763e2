"""Feature jobs over the statement feed and the account sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpanel.operators import features as feat
from cardpanel.operators.panel import (MAX_PERIOD, PERIODS, axis_mask, clean_histories,
                                       statement_cells)
from cardpanel.session import materialize
from cardpanel.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "statements"), read_table(spark, data_dir, "accounts")


def feature_engineering_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late streak, payment velocity and critical utilisation per kept user.

    ``user_id, feat_max_late_streak, feat_pay_velocity, critical_utilization_count,
    as_of_period``; see :func:`cardpanel.operators.features.behavioral_features`.
    The publishing job around it is :mod:`cardpanel.jobs.feature_engineering`.
    """
    statements, accounts = _inputs(spark, data_dir)
    return feat.behavioral_features(statements, accounts)


def backfill_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of every past cycle, written once and returned with its ``run_period``."""
    return materialize(feat.feature_history(*_inputs(spark, data_dir)), "feature-history")


def features_with_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural plus magnitude features and the first label, per kept user.

    Everything comes from one pivot of the feed, so the training set costs a
    single shuffle of the statements.  ``is_default`` is null for unlabelled
    users.
    """
    statements, accounts = _inputs(spark, data_dir)
    hist = materialize(clean_histories(statements), "histories")
    hist = feat.attach_limit(hist, feat.account_limits(accounts))
    out = feat.behavioral_columns(hist, axis_mask(hist))
    out = feat.history_magnitudes(out)
    return out.select("user_id", *feat.HYBRID_FEATURES, "as_of_period",
                      F.col("first_label").cast("int").alias("is_default"))


def statements_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per kept user: limit, first label and twelve bill/pay columns."""
    statements, accounts = _inputs(spark, data_dir)
    hist = clean_histories(statements)
    limits = feat.account_limits(accounts).drop("has_account")
    cols = [F.coalesce(F.nanvl(F.col(f"{p}_m{k}"), F.lit(0.0)), F.lit(0.0)).alias(f"{p}_m{k}")
            for p in ("bill", "pay") for k in range(PERIODS)]
    return (hist.join(limits, "user_id", "left")
            .select("user_id", "limit_bal", F.col("first_label").cast("int").alias("is_default"),
                    *cols))


def limit_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of panel users per source of their credit limit."""
    statements, accounts = _inputs(spark, data_dir)
    users = (statements.where(F.col("month_idx").between(0, MAX_PERIOD))
             .select("user_id").distinct())
    j = users.join(feat.account_limits(accounts), "user_id", "left")
    case = (F.when(F.col("has_account").isNull(), "no_account_row")
            .when(F.col("limit_bal").isNull(), "null_limit")
            .when(F.col("limit_bal") == 0, "zero_limit")
            .otherwise("positive_limit"))
    return j.groupBy(case.alias("limit_case")).agg(F.count(F.lit(1)).alias("users"))


def conflicting_label_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose statement rows carry both labels, with per-label row counts."""
    statements, _ = _inputs(spark, data_dir)
    rows = (statements.where(F.col("month_idx").between(0, MAX_PERIOD)
                             & F.col("is_default").isNotNull())
            .dropDuplicates())
    per_user = rows.groupBy("user_id").agg(
        F.count_if(F.col("is_default") == 0).alias("rows_0"),
        F.count_if(F.col("is_default") == 1).alias("rows_1"))
    conflicted = per_user.where((F.col("rows_0") > 0) & (F.col("rows_1") > 0))
    first = feat.first_labels(statements).withColumnRenamed("is_default", "first_label")
    return (conflicted.join(first, "user_id", "inner")
            .select("user_id", "rows_0", "rows_1", F.col("first_label").cast("int")))


def feature_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per value of the late-streak and critical-utilisation features."""
    f = feature_engineering_run(spark, data_dir)
    long = f.select(F.inline(F.array(
        F.struct(F.lit("feat_max_late_streak").alias("feature"),
                 F.col("feat_max_late_streak").alias("value")),
        F.struct(F.lit("critical_utilization_count").alias("feature"),
                 F.col("critical_utilization_count").alias("value")))))
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("users"))


def default_rate_by_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate per longest-late-streak value."""
    f = features_with_magnitudes(spark, data_dir).where(F.col("is_default").isNotNull())
    return (f.groupBy("feat_max_late_streak")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("is_default") == 1).alias("defaults"))
            .withColumn("default_rate", F.col("defaults") / F.col("users")))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users are late again next cycle, by cycle and length of their late streak."""
    hist = materialize(clean_histories(_inputs(spark, data_dir)[0]), "histories")
    return feat.roll_rates(hist, hist.agg(F.bit_or("period_mask")).first()[0] or 0)


def statement_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cycle cells of the feed (see :func:`statement_cells`)."""
    statements, _ = _inputs(spark, data_dir)
    return statement_cells(statements)
