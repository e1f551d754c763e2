"""Profiles of the account sheet (the exploratory analysis, as batch jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpanel.operators import profiling as prof
from cardpanel.sources.tables import BILL_COLS, PAY_COLS, read_table

LABEL = "default_payment_next_month"


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def describe_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of every sheet column."""
    return prof.describe_columns(_accounts(spark, data_dir))


def approx_describe_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_accounts with approximate quartiles (bounded memory per column)."""
    return prof.approx_describe_columns(_accounts(spark, data_dir))


def null_counts_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null or NaN) values per sheet column with the row count."""
    return prof.null_counts(_accounts(spark, data_dir))


def zero_heavy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sheet columns with the most zeros."""
    return prof.zero_counts(_accounts(spark, data_dir), 10).select("column", "zeros", "rank")


def default_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each default label in the sheet."""
    return prof.class_distribution(_accounts(spark, data_dir), LABEL) \
        .select(F.col("label").cast("int"), "count", "share")


def account_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and spread of the six bills and the average payment of each sheet row."""
    return prof.row_stats(_accounts(spark, data_dir), BILL_COLS, PAY_COLS)


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the average bill per default class."""
    acc = _accounts(spark, data_dir)
    rows = prof.row_stats(acc, BILL_COLS, PAY_COLS, keep=[F.col(LABEL).alias("label")])
    return prof.box_stats(rows, "avg_bill", "label").select(
        F.col("label").cast("int"), "n", "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", "outliers")


def account_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of average bill, bill spread, average payment and label."""
    acc = _accounts(spark, data_dir)
    rows = prof.row_stats(acc, BILL_COLS, PAY_COLS, keep=[LABEL])
    return prof.correlation_matrix(rows, ["avg_bill", "std_bill", "avg_pay", LABEL])
