"""Train the five-fold hybrid default model from the offline feature table.

    python -m cardpanel.jobs.train --input DIR --offline DIR --model DIR

Reads the behavioural features from the offline table, adds magnitude
features and labels from the statement feed, trains five-fold boosted trees
with early stopping, prints the pooled out-of-fold ROC-AUC and saves the
fold-0 model with its feature order.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cardpanel.operators import models as M
from cardpanel.operators.features import BEHAVIOR_FEATURES, HYBRID_FEATURES
from cardpanel.plans.features import features_with_magnitudes
from cardpanel.plans.training import train_hybrid
from cardpanel.session import build_session, shared_dir
from cardpanel.sources.files import offline_store_read, save_model


def train_from_offline(spark: SparkSession, input_dir: str, offline: str, model_dir: str) -> dict:
    shared_dir(spark)
    stored = offline_store_read(spark, offline).select("user_id", *BEHAVIOR_FEATURES)
    extra = features_with_magnitudes(spark, input_dir).drop(*BEHAVIOR_FEATURES, "as_of_period")
    train_set = M.sanitize_features(stored.join(extra, "user_id", "inner")
                                    .where(F.col("is_default").isNotNull()), HYBRID_FEATURES)
    result = train_hybrid(train_set)
    save_model(result.fold0_model.model, model_dir, result.features,
               {"kept_trees": result.fold0_model.n_trees})
    return {"pooled_auc": result.pooled_auc, "trees_per_fold": result.trees}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True)
    ap.add_argument("--offline", required=True)
    ap.add_argument("--model", required=True)
    args = ap.parse_args(argv)
    spark = build_session("cardpanel-train")
    print(json.dumps(train_from_offline(spark, args.input, args.offline, args.model)))


if __name__ == "__main__":
    main()
