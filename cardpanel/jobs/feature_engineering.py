"""Compute and publish the behavioural feature table.

    python -m cardpanel.jobs.feature_engineering --input DIR --output DIR

Reads ``statements`` and ``accounts`` from the input folder, reports the
panel's rule violations, writes the quarantined users, the feature table
(``features``), replaces the offline table (with ``as_of_period``) and merges
every user's row under ``customer:<user_id>`` into the newest version of the online
store, which gives the next one.  ``--store`` names the store to start from
while there is no version yet.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpanel.operators import features as feat
from cardpanel.operators import store as st
from cardpanel.operators.panel import (MAX_PERIOD, axis_mask, statement_cells, user_histories,
                                       validate_panel)
from cardpanel.session import build_session
from cardpanel.sources.files import offline_store_write
from cardpanel.sources.online_store import OnlineStore
from cardpanel.sources.tables import SCHEMAS, read_table


def publish_features(spark: SparkSession, input_dir: str, output_dir: str,
                     store_path: str | None = None) -> dict:
    """Run the feature job end to end; returns the panel report as a dict."""
    return publish_panel(spark, read_table(spark, input_dir, "statements"), read_table(spark, input_dir, "accounts"),
                         output_dir, store_path)


def publish_panel(spark: SparkSession, statements: DataFrame, accounts: DataFrame, output_dir: str,
                  store_path: str | None = None) -> dict:
    """Compute the features of a panel and publish them offline and online."""
    report = validate_panel(statements, MAX_PERIOD).first().asDict()
    cells = statement_cells(statements, MAX_PERIOD)
    hist = user_histories(cells).persist()
    quarantine = hist.where(~F.col("clean")).select("user_id", F.lit("conflicting_cycle_rows").alias("reason"))
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    kept = hist.where("clean").drop("clean")
    kept = feat.attach_limit(kept, feat.account_limits(accounts))
    features = feat.behavioral_columns(kept, axis_mask(kept)).select(*feat.FEATURE_COLUMNS)
    features.write.mode("overwrite").parquet(f"{output_dir}/features")
    table = spark.read.parquet(f"{output_dir}/features")
    offline_store_write(table, f"{output_dir}/offline")
    store = OnlineStore(spark, f"{output_dir}/online_store")
    store.start(spark.read.schema(SCHEMAS["online_records"]).parquet(store_path) if store_path else None)
    report["online_version"] = store.sync(st.encode_records(table))
    report["quarantined_users"] = quarantine.count()
    report["users"] = table.count()
    hist.unpersist()
    return report


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--store", default=None, help="online store to start from before there is a version")
    args = ap.parse_args(argv)
    spark = build_session("cardpanel-features")
    print(json.dumps(publish_features(spark, args.input, args.output, args.store)))


if __name__ == "__main__":
    main()
