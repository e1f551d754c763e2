"""Rolling bill means over the kept statement panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpanel.operators.panel import clean_panel
from cardpanel.operators.windows import rolling_mean, rolling_mean_full
from cardpanel.sources.tables import read_table


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(read_table(spark, data_dir, "statements"))


def rolling_mean_bill(spark: SparkSession, data_dir: str, w: int = 3) -> DataFrame:
    """Trailing per-user mean of bill_amt over the last ``w`` rows (nulls skipped)."""
    p = _panel(spark, data_dir)
    return rolling_mean(p, "bill_amt", w).select(
        "user_id", F.col("month_idx").cast("int"), "bill_amt", "rolling_mean")


def rolling_mean_full_window(spark: SparkSession, data_dir: str, w: int = 3) -> DataFrame:
    """Trailing per-user mean of bill_amt, defined only over ``w`` present values."""
    p = _panel(spark, data_dir)
    return rolling_mean_full(p, "bill_amt", w).select(
        "user_id", F.col("month_idx").cast("int"), "bill_amt", "rolling_mean")
