"""From a new account sheet to loan decisions.

    python -m cardpanel.jobs.sheet_decisions --input DIR --output DIR

Ingests ``accounts`` of the input folder into the long panel, computes and
publishes every panel user's features offline and online (starting from
``online_records``), and scores ``loan_requests`` from the store version just
written.  The decisions are in ``decisions`` of the output folder, beside the
panel, the quarantined accounts with their reason, and both feature stores.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpanel.jobs.feature_engineering import publish_panel
from cardpanel.jobs.ingest import ingest_sheet
from cardpanel.plans.serving import score_requests, unique_requests
from cardpanel.session import build_session, scratch_path
from cardpanel.sources.online_store import OnlineStore
from cardpanel.sources.tables import read_table, table_path


def decide_from_sheet(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Run all steps; returns the report of the panel and of the stores."""
    report = {"sheet": ingest_sheet(spark, table_path(input_dir, "accounts"), f"{output_dir}/sheet")}
    panel = spark.read.parquet(f"{output_dir}/sheet/panel").withColumns(
        {c: F.col(c).cast("int") for c in ("month_idx", "is_default")})
    report["features"] = publish_panel(spark, panel, read_table(spark, input_dir, "accounts"), output_dir,
                                       table_path(input_dir, "online_records"))
    store = OnlineStore(spark, f"{output_dir}/online_store").read(report["features"]["online_version"])
    scored = score_requests(unique_requests(spark, input_dir), store, read_table(spark, input_dir, "model_weights"))
    scored.select("request_id", "user_id", "status", "probability", "decision").write.mode("overwrite") \
        .parquet(f"{output_dir}/decisions")
    return report


def sheet_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan request decided from the features of the account sheet."""
    output = scratch_path(spark, "sheet-decisions")
    decide_from_sheet(spark, data_dir, output)
    return spark.read.parquet(f"{output}/decisions")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    args = ap.parse_args(argv)
    print(json.dumps(decide_from_sheet(build_session("cardpanel-sheet-decisions"), args.input, args.output)))


if __name__ == "__main__":
    main()
