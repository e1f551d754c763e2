"""Explicit schemas of the credit tables and a typed Parquet reader.

Every boundary reads with a declared ``StructType`` instead of inferring one,
so a drifted upstream file fails loudly rather than silently re-typing a
column.  Streams must declare their schema anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BILL_COLS = [f"bill_amt{k}" for k in range(1, 7)]
PAY_COLS = [f"pay_amt{k}" for k in range(1, 7)]
STATUS_COLS = ["pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"]

ACCOUNTS = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("limit_bal", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in ("sex", "education", "marriage", "age")]
    + [T.StructField(c, T.IntegerType()) for c in STATUS_COLS]
    + [T.StructField(c, T.DoubleType()) for c in BILL_COLS + PAY_COLS]
    + [T.StructField("default_payment_next_month", T.IntegerType())]
)

STATEMENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("month_idx", T.IntegerType()),
    T.StructField("bill_amt", T.DoubleType()),
    T.StructField("pay_amt", T.DoubleType()),
    T.StructField("is_default", T.IntegerType()),
])

FEATURE_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("as_of_period", T.IntegerType()),
    T.StructField("feat_max_late_streak", T.IntegerType()),
    T.StructField("feat_pay_velocity", T.DoubleType()),
    T.StructField("critical_utilization_count", T.IntegerType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

STORE_FIELD = T.StructType([T.StructField("name", T.StringType()),
                            T.StructField("value", T.StringType())])

ONLINE_RECORDS = T.StructType([
    T.StructField("record_key", T.StringType()),
    T.StructField("fields", T.ArrayType(STORE_FIELD)),
    T.StructField("saved_at", T.TimestampNTZType()),
])

LOAN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("limit_bal", T.DoubleType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("education", T.IntegerType()),
    T.StructField("marriage", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("mean_bill_amt", T.DoubleType()),
    T.StructField("max_bill_amt", T.DoubleType()),
    T.StructField("mean_pay_amt", T.DoubleType()),
    T.StructField("sum_pay_amt", T.DoubleType()),
])

SCORE_LOG = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("sample", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("outcome", T.IntegerType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "accounts": ACCOUNTS,
    "statements": STATEMENTS,
    "feature_updates": FEATURE_UPDATES,
    "online_records": ONLINE_RECORDS,
    "loan_requests": LOAN_REQUESTS,
    "score_log": SCORE_LOG,
    "model_weights": MODEL_WEIGHTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open ``<data_dir>/<name>.parquet`` as a file stream with its schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name))
