"""What the loan decisions mean for applicants: model changes and equal treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpanel.functions.columns import APPROVED, credit_decision
from cardpanel.operators import store as st
from cardpanel.operators.scoring import load_linear_model
from cardpanel.plans.serving import HYBRID_MODEL, request_values, unique_requests
from cardpanel.sources.tables import read_table

CURRENT_MODEL = "magnitude_lr_v1"


def _answered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    found = st.lookup(unique_requests(spark, data_dir), read_table(spark, data_dir, "online_records"))
    return found.where("status = 200")


def account_outcomes(accounts: DataFrame) -> DataFrame:
    """Whether any sheet row of an account says ``defaulted``, by its id as applicants send it.

    Accounts without a label in any row are left out.
    """
    label = F.col("default_payment_next_month")
    return (accounts.where(label.isNotNull() & (F.col("id") >= 0)).groupBy(F.col("id").cast("string").alias("user_id"))
            .agg(F.bool_or(label == 1).alias("defaulted")))


def model_swap_sets(spark: SparkSession, data_dir: str, current: str = CURRENT_MODEL) -> DataFrame:
    """Applicants who win or lose a loan if another model replaces ``current``, and their defaults.

    Requests are folded to one row per applicant and pair of decisions before outcomes are joined,
    so an applicant with very many requests is no hot key.
    """
    weights = read_table(spark, data_dir, "model_weights")
    decide = lambda name: credit_decision(load_linear_model(weights, name).probability())
    others = [r.model_id for r in weights.select("model_id").distinct().orderBy("model_id").collect() if r.model_id != current]
    if not others:
        return spark.createDataFrame([], "model_id string, old_decision string, new_decision string, requests long, applicants long,"
                                         " labelled long, defaults long, default_rate double")
    # Each stored value is parsed once, not once for every model that weighs it.
    known = _answered_requests(spark, data_dir).withColumns(request_values())
    decided = known.select("user_id", decide(current).alias("old_decision"), F.inline(F.array(
        *[F.struct(F.lit(name).alias("model_id"), decide(name).alias("new_decision")) for name in others])))
    pair = ["model_id", "old_decision", "new_decision"]
    applicants = decided.groupBy(*pair, "user_id").agg(F.count(F.lit(1)).alias("requests"))
    return (applicants.join(account_outcomes(read_table(spark, data_dir, "accounts")), "user_id", "left").groupBy(*pair)
            .agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("applicants"),
                 F.count("defaulted").alias("labelled"), F.count_if("defaulted").alias("defaults"))
            .withColumn("default_rate", F.try_divide("defaults", "labelled")))


def fair_lending_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval by sex, education, marital status and age in tens, overall and among good payers.

    ``impact_ratio`` compares a group with the most approved group of its attribute.
    """
    model = load_linear_model(read_table(spark, data_dir, "model_weights"), HYBRID_MODEL)
    groups = {"sex": F.col("sex"), "education": F.col("education"), "marriage": F.col("marriage"),
              "age": (F.floor(F.col("age") / 10) * 10)}
    decided = _answered_requests(spark, data_dir).select(
        "user_id", *[F.coalesce(value.cast("string"), F.lit("missing")).alias(name) for name, value in groups.items()],
        (credit_decision(model.probability(request_values())) == APPROVED).alias("approved"))
    counts = decided.groupBy("user_id", *groups, "approved").agg(F.count(F.lit(1)).alias("n"))
    known = counts.join(account_outcomes(read_table(spark, data_dir, "accounts")), "user_id", "left")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    good = ~F.col("defaulted")
    report = (known.select("n", "approved", "defaulted", F.inline(F.array(
        *[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("group_value")) for name in groups])))
        .groupBy("attribute", "group_value")
        .agg(F.sum("n").alias("requests"), total(F.col("approved")).alias("approved"), total(good).alias("good_requests"),
             total(good & F.col("approved")).alias("good_approved"))
        .withColumn("approval_share", F.col("approved") / F.col("requests")))
    highest = F.max("approval_share").over(Window.partitionBy("attribute"))
    return report.select("attribute", "group_value", "requests", "approved", "approval_share",
                         F.try_divide("approval_share", highest).alias("impact_ratio"), "good_requests",
                         F.try_divide("good_approved", "good_requests").alias("good_approval_share"))
