"""Always-on streaming jobs.

    python -m cardpanel.jobs.streams features --statements DIR --accounts PATH --output DIR --checkpoint DIR
    python -m cardpanel.jobs.streams store    --updates DIR --store PATH --output DIR --checkpoint DIR
    python -m cardpanel.jobs.streams scores   --requests DIR --store PATH --weights PATH --output DIR --checkpoint DIR
    python -m cardpanel.jobs.streams lookups  --requests DIR --store PATH --output DIR --checkpoint DIR
    python -m cardpanel.jobs.streams drift    --scores DIR --output DIR --checkpoint DIR

Each job reads its source folder as a file stream, keeps its progress in the
checkpoint folder and runs until stopped; ``--once`` drains what is there
and exits.  Restarting on the same checkpoint resumes without loss or
double counting.
"""

from __future__ import annotations

import argparse

from cardpanel.session import build_session
from cardpanel.sources.tables import SCHEMAS
from cardpanel.streaming import jobs


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=["features", "store", "scores", "lookups", "drift"])
    for opt in ("statements", "accounts", "updates", "store", "requests", "weights", "scores"):
        ap.add_argument(f"--{opt}")
    ap.add_argument("--output", required=True)
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--max-files", type=int, default=None)
    ap.add_argument("--once", action="store_true")
    a = ap.parse_args(argv)
    spark = build_session(f"cardpanel-stream-{a.job}")
    kw = dict(max_files=a.max_files, available_now=a.once)
    if a.job == "features":
        q = jobs.start_behavioral_features(spark, a.statements, a.accounts, a.output, a.checkpoint, **kw)
    elif a.job == "store":
        q = jobs.start_online_sync(spark, a.updates, a.store, a.output, a.checkpoint, **kw)
    elif a.job == "scores":
        store = spark.read.schema(SCHEMAS["online_records"]).parquet(a.store)
        weights = spark.read.schema(SCHEMAS["model_weights"]).parquet(a.weights)
        q = jobs.start_score_requests(spark, a.requests, store, weights, a.output, a.checkpoint, **kw)
    elif a.job == "lookups":
        store = spark.read.schema(SCHEMAS["online_records"]).parquet(a.store)
        q = jobs.start_lookup_status_counts(spark, a.requests, store, a.output, a.checkpoint, **kw)
    else:
        q = jobs.start_daily_score_drift(spark, a.scores, a.output, a.checkpoint, **kw)
    q.awaitTermination()


if __name__ == "__main__":
    main()
