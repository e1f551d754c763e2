"""Ingest the wide account sheet into the long statement panel.

    python -m cardpanel.jobs.ingest --sheet PATH --output DIR [--csv]

Reads the sheet (Parquet, or delimited exports with ``--csv``) with an
explicit schema, normalises column names, quarantines conflicting or
unlabelled accounts with their reason, validates the panel and writes it
ordered by ``user_id, month_idx``.  Rows of an export that can't be read are
written to ``unreadable``.  A rerun overwrites the output.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from cardpanel.operators.panel import assert_valid_panel, sort_panel, validate_panel
from cardpanel.plans.ingest import sheet_to_panel
from cardpanel.session import build_session
from cardpanel.sources.files import read_wide_accounts
from cardpanel.sources.tables import ACCOUNTS


def ingest_sheet(spark: SparkSession, sheet_path: str, output_dir: str, csv: bool = False) -> dict:
    unread = {}
    if csv:
        sheet, unreadable = read_wide_accounts(spark, sheet_path, ACCOUNTS)
        unreadable.write.mode("overwrite").parquet(f"{output_dir}/unreadable")
        unread["unreadable"] = spark.read.parquet(f"{output_dir}/unreadable").count()
    else:
        sheet = spark.read.schema(ACCOUNTS).parquet(sheet_path)
    panel, quarantine = sheet_to_panel(sheet)
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    report = validate_panel(panel).first()
    assert_valid_panel(report)
    sort_panel(panel).write.mode("overwrite").parquet(f"{output_dir}/panel")
    return {**report.asDict(), **unread, "quarantined": spark.read.parquet(f"{output_dir}/quarantine").count()}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--sheet", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--csv", action="store_true")
    args = ap.parse_args(argv)
    spark = build_session("cardpanel-ingest")
    print(json.dumps(ingest_sheet(spark, args.sheet, args.output, args.csv)))


if __name__ == "__main__":
    main()
