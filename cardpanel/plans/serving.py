"""Online store sync, feature lookups and loan-request scoring jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpanel.functions.columns import REJECTED, credit_decision, finite
from cardpanel.operators import store as st
from cardpanel.operators.scoring import load_linear_model
from cardpanel.operators.windows import latest_per_key
from cardpanel.plans.features import feature_engineering_run, features_with_magnitudes
from cardpanel.session import discard, materialize, scratch_path
from cardpanel.sources.online_store import OnlineStore
from cardpanel.sources.tables import read_table

HYBRID_MODEL = "hybrid_lr_v1"
REQUEST_AMOUNTS = ["mean_bill_amt", "max_bill_amt", "mean_pay_amt", "sum_pay_amt"]


def merged_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store snapshot after merging each user's winning feature update."""
    store = read_table(spark, data_dir, "online_records")
    updates = read_table(spark, data_dir, "feature_updates")
    return st.upsert(store, st.encode_records(st.latest_updates(updates)))


def online_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged store as ``record_key, field, value`` rows."""
    return st.store_rows(merged_store(spark, data_dir))


def nightly_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """One store sync per publication day and what each changed.

    Every run merges its day's updates into the version that the run before it wrote. The winning
    updates of all days are found in one pass and stored by day, so a run reads only its own.
    """
    updates = read_table(spark, data_dir, "feature_updates").withColumn("day", F.to_date("published_at"))
    store = OnlineStore(spark, scratch_path(spark, "nightly-store"))
    store.start(read_table(spark, data_dir, "online_records"))
    winners = materialize(latest_per_key(updates, ["day", "user_id"], st.UPDATE_ORDER)
                          .select("day", "user_id", "published_at", *st.FEATURE_FIELDS), "daily-winners", by="day")
    report = []
    for day, count in sorted(updates.groupBy("day").agg(F.count_distinct("update_id")).collect()):
        records = st.encode_records(winners.where(F.col("day") == day), keep=["published_at"])
        done = store.changes(store.sync(records, F.col("published_at"), stored=True))
        report.append((day, count, done["updated"], done["added"], done["changed"], done["keys"]))
    discard(winners)
    return spark.createDataFrame(report, "day date, updates long, users long, new_keys long, changed_keys long, store_keys long")


def features_as_of_period(spark: SparkSession, data_dir: str, p: int = 8) -> DataFrame:
    """Each user's feature row that was current at period ``p`` (point in time)."""
    upd = read_table(spark, data_dir, "feature_updates").where(F.col("as_of_period") <= p)
    latest = latest_per_key(upd.select("user_id", "as_of_period", "published_at", "update_id",
                                       *st.FEATURE_FIELDS),
                            ["user_id"], ["as_of_period", "published_at", "update_id"])
    return latest.select("user_id", "as_of_period", "update_id", *st.FEATURE_FIELDS)


def unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id (client retries are identical copies)."""
    return read_table(spark, data_dir, "loan_requests").dropDuplicates(["request_id"])


def _looked_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.lookup(unique_requests(spark, data_dir), read_table(spark, data_dir, "online_records"))


def serve_feature_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and served JSON body of every lookup of the request log."""
    j = _looked_up(spark, data_dir)
    return j.select("request_id", "user_id", "status",
                    F.when(F.col("status") == 200, st.fields_json(F.col("fields"))).alias("body"))


def lookup_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups per calendar day and status."""
    j = _looked_up(spark, data_dir)
    return j.groupBy(F.to_date("received_at").alias("day"), "status") \
        .agg(F.count(F.lit(1)).alias("requests"))


def lookup_miss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed lookups split into sheet accounts missing from the store and unknown ids."""
    misses = _looked_up(spark, data_dir).where(F.col("status") == 404)
    ids = (read_table(spark, data_dir, "accounts").select(F.col("id").cast("string").alias("user_id"))
           .where(~F.col("user_id").startswith("-")).distinct().withColumn("_known", F.lit(True)))
    j = misses.join(ids, "user_id", "left")
    reason = F.when(F.col("_known"), "known_account").otherwise("unknown_id")
    return j.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("distinct_ids"))


def top_requested_users(spark: SparkSession, data_dir: str, k: int = 10,
                        slices: int = 64) -> DataFrame:
    """The ``k`` most requested ids per day (ties by id), a top-k report."""
    req = unique_requests(spark, data_dir).where(
        F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    counts = req.groupBy(F.to_date("received_at").alias("day"), "user_id") \
        .agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc(), F.col("user_id")]
    # Exact two-stage top-k: the day's top k lies within the union of the top k
    # of each id-hash slice, so no task ranks a whole day's ids.
    slice_ = F.pmod(F.xxhash64("user_id"), F.lit(slices))
    local = Window.partitionBy("day", slice_).orderBy(*order)
    candidates = counts.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    w = Window.partitionBy("day").orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", "rank", "user_id", "requests"))


def approx_daily_requesters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Requests (exact) and distinct requesting ids (HyperLogLog++) per day."""
    req = unique_requests(spark, data_dir)
    uid = F.when(F.col("user_id") != "", F.col("user_id"))
    return req.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct(uid, rsd).alias("requesters"))


def request_values() -> dict[str, Column]:
    """Model inputs of looked-up requests: stored features and the request's amounts, missing as 0."""
    values = {f: F.coalesce(st.field_value(F.col("fields"), f), F.lit(0.0)) for f in st.FEATURE_FIELDS}
    return values | {f: F.coalesce(F.col(f), F.lit(0.0)) for f in REQUEST_AMOUNTS}


def score_requests(requests: DataFrame, store: DataFrame, weights: DataFrame,
                   model_id: str = HYBRID_MODEL) -> DataFrame:
    """Look up, overlay application amounts, score with the fixed model and decide.

    Stored behavioural fields (missing as 0) are combined with the request's
    amounts (null as 0); requests without a record get no probability.
    """
    return score_looked_up(st.lookup(requests, store), weights, model_id)


def score_looked_up(j: DataFrame, weights: DataFrame, model_id: str = HYBRID_MODEL) -> DataFrame:
    """Score and decide requests that already carry their ``status`` and stored ``fields``."""
    model = load_linear_model(weights, model_id)
    values = request_values()
    missing = [f for f in model.features if f not in values]
    if missing:
        raise KeyError(f"model {model_id} needs features the request path lacks: {missing}")
    p = F.when(F.col("status") == 200, model.probability(values))
    return j.select("request_id", "user_id", "status", p.alias("probability"), "received_at",
                    *[c for c in ("update_id",) if c in j.columns]) \
        .withColumn("decision", credit_decision("probability"))


def score_loan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, default probability and decision of every distinct loan request."""
    s = score_requests(unique_requests(spark, data_dir), read_table(spark, data_dir, "online_records"),
                       read_table(spark, data_dir, "model_weights"))
    return s.select("request_id", "user_id", "status", "probability", "decision")


def replay_request_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every request got, by the store as it stood when the request arrived.

    The first snapshot counts as older than all requests; ``update_id`` names the update that the
    user's record showed.
    """
    requests = st.updates_as_of(unique_requests(spark, data_dir), read_table(spark, data_dir, "feature_updates"))
    requests = requests.select("*", "update.*", F.col("update").isNotNull().alias("updated")).drop("update")
    found = st.lookup(requests, read_table(spark, data_dir, "online_records"))
    found = (found.withColumn("fields", F.when(F.col("updated"), st.merge_fields(F.col("fields"), st.field_entries())).otherwise(F.col("fields")))
             .withColumn("status", st.lookup_status(F.col("user_id"), F.col("fields").isNotNull())))
    return score_looked_up(found, read_table(spark, data_dir, "model_weights")).select(
        "request_id", "user_id", "status", "update_id", "probability", "decision")


def reconcile_feature_stores(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Every value on which the online store and freshly computed features disagree."""
    offline = feature_engineering_run(spark, data_dir).select(
        st.store_key("user_id").alias("record_key"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), finite(F.col(f)).alias("offline_value"))
                           for f in st.FEATURE_FIELDS])))
    online = read_table(spark, data_dir, "online_records").select(
        "record_key", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), finite(st.field_value(F.col("fields"), f)).alias("online_value"))
                                         for f in st.FEATURE_FIELDS])))
    issue = (F.when(F.col("online_value").isNull() & F.col("offline_value").isNotNull(), "missing_online")
             .when(F.col("offline_value").isNull() & F.col("online_value").isNotNull(), "missing_offline")
             .when(F.abs(F.col("offline_value") - F.col("online_value")) > tolerance, "differs"))
    return (offline.join(online, ["record_key", "feature"], "full_outer").withColumn("issue", issue)
            .where("issue IS NOT NULL").select("record_key", "feature", "issue", "offline_value", "online_value"))


def explain_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature moved a rejected request's score against the average scored request."""
    model = load_linear_model(read_table(spark, data_dir, "model_weights"), HYBRID_MODEL)
    found = _looked_up(spark, data_dir).where("status = 200")
    values = request_values()
    scored = materialize(found.select("request_id", *[values[f].alias(f) for f in model.features],
                                      credit_decision(model.probability(values)).alias("decision")), "scored-requests")
    means = scored.agg(*[F.avg(f).alias(f) for f in model.features]).first()
    parts = F.array(*[F.struct((-(F.col(f) - F.lit(means[f])) * weight).alias("less"), F.lit(f).alias("feature"),
                               F.col(f).alias("value")) for f, weight in model.terms])
    ranked = scored.where(F.col("decision") == REJECTED).select("request_id", F.posexplode(F.array_sort(parts)).alias("place", "part"))
    return ranked.select("request_id", "part.feature", "part.value", (-F.col("part.less")).alias("contribution"),
                         (F.col("place") + 1).alias("rank"))


def daily_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved and rejected requests per day of arrival with the reject share."""
    s = score_requests(unique_requests(spark, data_dir), read_table(spark, data_dir, "online_records"),
                       read_table(spark, data_dir, "model_weights")).where(F.col("status") == 200)
    out = s.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("decision") == REJECTED).alias("rejected"))
    return out.select("day", "scored", "rejected", (F.col("scored") - F.col("rejected")).alias("approved"),
                      (F.col("rejected") / F.col("scored")).alias("reject_share"))


def score_all_users(spark: SparkSession, data_dir: str, model_id: str = HYBRID_MODEL) -> DataFrame:
    """Probability and decision of every user of the feature table."""
    model = load_linear_model(read_table(spark, data_dir, "model_weights"), model_id)
    f = features_with_magnitudes(spark, data_dir)
    values = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
              for c in model.features}
    p = model.probability(values)
    return f.select("user_id", p.alias("probability")).withColumn("decision", credit_decision("probability"))
