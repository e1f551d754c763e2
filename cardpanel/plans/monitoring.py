"""Score and feature monitoring jobs over the score log and the feature stream."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpanel.functions.columns import psi_status
from cardpanel.operators import drift, metrics
from cardpanel.session import materialize
from cardpanel.sources.tables import read_table

BEHAVIOR_FEATURES = ["feat_max_late_streak", "feat_pay_velocity", "critical_utilization_count"]
DEFAULT_CUTOFF = datetime(2026, 6, 15)
BASELINE_MODEL = "magnitude_v1"


def scored_rows(score_log: DataFrame, sample: str) -> DataFrame:
    """Rows of one sample with a usable probability (neither null nor NaN)."""
    return drift.drop_missing(score_log.where(F.col("sample") == sample), "probability")


def value_counts(df: DataFrame, keys, value: str = "probability") -> DataFrame:
    """Rows folded to ``(keys..., value, n)`` and written once to the shared folder.

    A drift check reads its samples in many branches (percentile edges, bucket
    counts, totals); they all read this small table, so the log is scanned
    and shuffled once.
    """
    return materialize(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")), "value-counts")


def _scored_counts(log: DataFrame, extra=()) -> DataFrame:
    usable = drift.drop_missing(log, "probability")
    return value_counts(usable, ["model_version", "sample", *extra])


def _models(score_log: DataFrame) -> DataFrame:
    return score_log.select("model_version").distinct()


def model_stability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each model's test scores against its training scores, with status."""
    log = read_table(spark, data_dir, "score_log")
    c = _scored_counts(log)
    psi = drift.psi_by_group(c.where(F.col("sample") == "train"), c.where(F.col("sample") == "test"),
                             "probability", ["model_version"], weight="n")
    return (_models(log).join(psi.select("model_version", "psi"), "model_version", "left")
            .withColumn("status", psi_status("psi")))


def daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PSI of each model's live scores against all of its training scores."""
    log = read_table(spark, data_dir, "score_log")
    c = _scored_counts(log.where(F.col("sample").isin("train", "live")),
                       [F.to_date("scored_at").alias("day")])
    psi = drift.psi_by_group(c.where(F.col("sample") == "train"), c.where(F.col("sample") == "live"),
                             "probability", ["model_version"], ["model_version", "day"], weight="n")
    return psi.select("model_version", "day", F.col("actual_rows").alias("rows"), "psi",
                      psi_status("psi").alias("status"))


def feature_drift_report(spark: SparkSession, data_dir: str,
                         cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """PSI of each published feature, rows before the cutoff against rows after."""
    upd = read_table(spark, data_dir, "feature_updates").dropDuplicates(["update_id"])
    long = upd.select("published_at", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in BEHAVIOR_FEATURES]))).where(F.col("value").isNotNull())
    c = value_counts(long.withColumn("_after", F.col("published_at") >= F.lit(cutoff)),
                     ["feature", "_after"], "value")
    expected, actual = c.where(~F.col("_after")), c.where(F.col("_after"))
    psi = drift.psi_by_group(expected, actual, "value", ["feature"], weight="n")
    features = spark.createDataFrame([(f,) for f in BEHAVIOR_FEATURES], "feature string")
    e_n = expected.groupBy("feature").agg(F.sum("n").alias("expected_rows"))
    a_n = actual.groupBy("feature").agg(F.sum("n").alias("actual_rows"))
    return (features.join(e_n, "feature", "left").join(a_n, "feature", "left")
            .join(psi.select("feature", "psi"), "feature", "left")
            .select("feature", F.coalesce("expected_rows", F.lit(0)).alias("expected_rows"),
                    F.coalesce("actual_rows", F.lit(0)).alias("actual_rows"), "psi",
                    psi_status("psi").alias("status")))


def score_psi_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of live against training scores on ten equal-width percent buckets."""
    log = read_table(spark, data_dir, "score_log")
    c = _scored_counts(log.where(F.col("sample").isin("train", "live"))) \
        .withColumn("pct", F.col("probability") * 100)
    edges = _models(log).withColumn("edges", drift.fixed_edges(0.0, 100.0, 10))
    psi = drift.psi_by_group(c.where(F.col("sample") == "train"), c.where(F.col("sample") == "live"),
                             "pct", ["model_version"], edges=edges, weight="n")
    return _models(log).join(psi.select("model_version", "psi"), "model_version", "left")


def _test_auc(log: DataFrame, sample: str) -> DataFrame:
    return metrics.roc_auc(scored_rows(log, sample), "probability", "outcome", ["model_version"])


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: test and live ROC-AUC and live drift against training scores."""
    log = read_table(spark, data_dir, "score_log")
    test = _test_auc(log, "test").select("model_version", F.col("n").alias("n_test"),
                                          F.col("auc").alias("test_auc"))
    live = _test_auc(log, "live").select("model_version", F.col("n").alias("n_live_labelled"),
                                          F.col("auc").alias("live_auc"))
    c = _scored_counts(log.where(F.col("sample").isin("train", "live")))
    psi = drift.psi_by_group(c.where(F.col("sample") == "train"), c.where(F.col("sample") == "live"),
                             "probability", ["model_version"], weight="n")
    return (_models(log).join(test, "model_version", "left").join(live, "model_version", "left")
            .join(psi.select("model_version", F.col("psi").alias("live_psi")), "model_version", "left")
            .select("model_version", F.coalesce("n_test", F.lit(0)).alias("n_test"), "test_auc",
                    F.coalesce("n_live_labelled", F.lit(0)).alias("n_live_labelled"), "live_auc",
                    "live_psi", psi_status("live_psi").alias("live_status")))


def auc_uplift_leaderboard(spark: SparkSession, data_dir: str,
                           baseline: str = BASELINE_MODEL) -> DataFrame:
    """Models ranked by test ROC-AUC with uplift over the baseline model."""
    log = read_table(spark, data_dir, "score_log")
    auc = _models(log).join(_test_auc(log, "test").select("model_version", "auc"),
                            "model_version", "left")
    base = auc.where(F.col("model_version") == baseline).select(F.max("auc")).scalar()
    return auc.select(
        "model_version", "auc",
        (F.col("auc") - base).alias("uplift"),
        (F.lit(100.0) * (F.col("auc") - base) / base).alias("uplift_pct"),
        F.when(F.col("auc").isNotNull(),
               F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last()))).alias("rank"))


def approx_score_quantile_edges(spark: SparkSession, data_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate decile edges of each model's training scores (rank error ~1/accuracy)."""
    log = read_table(spark, data_dir, "score_log")
    edges = drift.approx_quantile_edges(scored_rows(log, "train"), "probability",
                                        ["model_version"], 10, accuracy)
    return edges.select("model_version", F.posexplode("edges").alias("q", "edge"))


def approx_roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC-AUC per model from binned scores; no ordering of raw scores.

    A model without usable test rows is listed with ``n`` 0 and no AUC.
    """
    log = read_table(spark, data_dir, "score_log")
    auc = metrics.binned_roc_auc(scored_rows(log, "test"), "probability", "outcome",
                                 ["model_version"])
    return (_models(log).join(auc, "model_version", "left")
            .select("model_version", F.coalesce("n", F.lit(0)).alias("n"), "auc"))


def approval_threshold_curve(spark: SparkSession, data_dir: str, slices: int = 1000) -> DataFrame:
    """Approved applicants and their defaults at every score that could be the cut-off, per model.

    Equal scores are folded first; running totals go over slices of the score range and then inside
    each slice, so no task orders all scores of a model.
    """
    p = F.col("probability")
    counts = (read_table(spark, data_dir, "score_log")
              .where((F.col("sample") == "test") & p.isNotNull() & ~F.isnan(p) & F.col("outcome").isNotNull())
              .groupBy("model_version", (p + 0.0).alias("threshold"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == 1).alias("defaults"))
              .withColumn("slice", F.floor(F.col("threshold") * slices)))
    model = Window.partitionBy("model_version")
    earlier = model.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
    totals = counts.groupBy("model_version", "slice").agg(F.sum("n").alias("n"), F.sum("defaults").alias("defaults"))
    totals = totals.select("model_version", "slice", before("n"), before("defaults"), F.sum("n").over(model).alias("total"))
    inside = Window.partitionBy("model_version", "slice").orderBy("threshold")
    return (counts.withColumns({c: F.sum(c).over(inside) for c in ("n", "defaults")}).join(totals, ["model_version", "slice"])
            .withColumns({"approved": F.col("n") + F.col("n_before"), "approved_defaults": F.col("defaults") + F.col("defaults_before")})
            .select("model_version", "threshold", "approved", "approved_defaults",
                    (F.col("approved") / F.col("total")).alias("approval_share"),
                    (F.col("approved_defaults") / F.col("approved")).alias("default_rate")))


def auc_uplift_significance(spark: SparkSession, data_dir: str, baseline: str = BASELINE_MODEL) -> DataFrame:
    """Whether each model's test AUC differs from the baseline's by more than chance.

    The error of an AUC is the sum of what each row adds to it (DeLong's placement values). These
    are first summed by user, since a user's scores, also those by both models, are not independent.
    """
    log = read_table(spark, data_dir, "score_log")
    rows = materialize(scored_rows(log, "test").where("outcome IS NOT NULL").groupBy("model_version", "user_id", "probability").agg(
        F.count_if(F.col("outcome") == 1).alias("pos"), F.count_if(F.col("outcome") == 0).alias("neg")), "test-outcomes")
    placed = metrics.placements(rows, "probability", ["model_version"])
    auc = (placed.groupBy("model_version").agg(F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"),
                                               F.sum(F.col("pos") * F.col("neg_below")).alias("wins"))
           .select("model_version", "n_pos", "n_neg", F.try_divide("wins", F.col("n_pos") * F.col("n_neg")).alias("auc")))
    auc = {r.model_version: r for r in auc.collect()}  # one row per model
    models = [r.model_version for r in _models(log).collect()]
    known = [m for m in models if m in auc and auc[m].auc is not None]
    found = []
    if baseline in known:
        score = lambda m: F.lit(auc[m].auc)
        part = lambda m: F.when(F.col("model_version") == m, (
            F.col("pos") * (F.col("neg_below") / auc[m].n_neg - score(m)) / auc[m].n_pos
            + F.col("neg") * (F.col("pos_above") / auc[m].n_pos - score(m)) / auc[m].n_neg))
        users = (rows.join(placed.drop("pos", "neg"), ["model_version", "probability"]).groupBy("user_id")
                 .agg(*[F.coalesce(F.sum(part(m)), F.lit(0.0)).alias(f"d{k}") for k, m in enumerate(known)]))
        base = F.col(f"d{known.index(baseline)}")
        errors = users.agg(*[F.sqrt(F.sum(F.pow(F.col(f"d{k}") - base, 2))) for k in range(len(known))]).first()
        found = [(m, auc[m].auc - auc[baseline].auc, error) for m, error in zip(known, errors)]
    found += [(m, None, None) for m in models if m not in {name for name, _, _ in found}]
    reach = 1.96 * F.col("uplift_se")
    return spark.createDataFrame(found, "model_version string, uplift double, uplift_se double").select(
        "*", (F.col("uplift") - reach).alias("ci_low"), (F.col("uplift") + reach).alias("ci_high"),
        (F.abs("uplift") > reach).alias("significant"))


def calibrate_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live scores as default probabilities, by each model's isotonic fit to its test outcomes.

    ``calibrated`` is null for a model without test outcomes.
    """
    log = read_table(spark, data_dir, "score_log")
    known = value_counts(scored_rows(log, "test").where("outcome IS NOT NULL"), ["model_version", "outcome"])
    curve = known.groupBy("model_version", "probability").agg(
        (F.sum(F.col("outcome") * F.col("n")) / F.sum("n")).alias("rate"), F.sum("n").cast("double").alias("n"))
    live = scored_rows(log, "live").select("score_id", "model_version", "probability")
    fitted = [r.model_version for r in curve.select("model_version").distinct().collect()]
    parts = [live.where(~F.col("model_version").isin(fitted)).withColumn("calibrated", F.lit(None).cast("double"))]
    isotonic = IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="n", predictionCol="calibrated")
    parts += [isotonic.fit(curve.where(F.col("model_version") == m)).transform(live.where(F.col("model_version") == m)) for m in fitted]
    return reduce(DataFrame.unionByName, parts)
