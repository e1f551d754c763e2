"""Merge published feature updates into the online store.

    python -m cardpanel.jobs.store_sync --updates PATH --output DIR [--store PATH]

Each user's latest update is merged field by field into the newest version of the
store in the output folder (at first into ``--store``), which gives the next version.  Changed records carry the time at which their
update was published, so a rerun on the same updates writes the same store.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cardpanel.operators import store as st
from cardpanel.session import build_session
from cardpanel.sources.online_store import OnlineStore
from cardpanel.sources.tables import SCHEMAS


def sync_store(spark: SparkSession, updates_path: str, output_dir: str,
               store_path: str | None = None) -> int:
    """Write the next version of the store and return its number."""
    updates = spark.read.schema(SCHEMAS["feature_updates"]).parquet(updates_path)
    records = st.encode_records(st.latest_updates(updates), keep=["published_at"])
    store = OnlineStore(spark, output_dir)
    store.start(spark.read.schema(SCHEMAS["online_records"]).parquet(store_path) if store_path else None)
    return store.sync(records, F.col("published_at"))


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--updates", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--store", default=None, help="online store to start from before there is a version")
    args = ap.parse_args(argv)
    print(sync_store(build_session("cardpanel-store-sync"), args.updates, args.output, args.store))


if __name__ == "__main__":
    main()
