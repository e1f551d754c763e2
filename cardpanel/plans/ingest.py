"""Ingest of the wide account sheet into the long statement panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpanel.operators.panel import (enforce_panel_schema, normalize_columns, resolve_target,
                                       wide_to_long)
from cardpanel.plans.quality import sheet_quarantine
from cardpanel.sources.files import read_wide_accounts
from cardpanel.sources.tables import ACCOUNTS, BILL_COLS, PAY_COLS, read_table


def sheet_to_panel(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise, quarantine and unpivot a wide sheet.

    Returns ``(panel, quarantine)``.  Exact repeated rows count once; an id
    with two different rows, or a row whose label is null or not 0/1, is
    quarantined and gives no panel rows.  Each kept account gives six rows,
    ``month_idx = k - 1`` holding ``bill_amtk`` and ``pay_amtk``.
    """
    wide = normalize_columns(sheet)
    label = resolve_target(wide.columns)
    quarantine = sheet_quarantine(wide.withColumnRenamed("user_id", "id"), label)
    kept = (wide.dropDuplicates()
            .join(quarantine.select(F.col("id").alias("user_id")), "user_id", "left_anti"))
    panel = wide_to_long(kept, BILL_COLS, PAY_COLS, "user_id", label)
    return enforce_panel_schema(panel), quarantine


def ingest_account_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long panel of the account sheet (``user_id, month_idx, bill_amt, pay_amt, is_default``)."""
    panel, _ = sheet_to_panel(read_table(spark, data_dir, "accounts"))
    return panel


def load_sheet_exports(spark: SparkSession, exports: str, quarantine: str) -> DataFrame:
    """All rows of the delimited exports in a folder, typed, with the id as ``user_id``.

    Lines and values that can't be read are written to ``quarantine`` with their file and reason.
    """
    accounts, unreadable = read_wide_accounts(spark, exports, ACCOUNTS)
    unreadable.write.mode("overwrite").parquet(quarantine)
    return accounts.withColumnRenamed("id", "user_id")
