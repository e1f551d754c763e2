"""The online feature store as a keyed table of string fields.

A store snapshot is a table ``record_key STRING, fields ARRAY<STRUCT<name,
value>>, saved_at TIMESTAMP``: one row per key ``customer:<user_id>`` holding
one entry per field name, values as decimal text.  Updates are merged field
by field: new fields replace same-named ones, other fields and keys survive.
Snapshots are immutable; every sync writes a new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpanel.functions.columns import STORE_KEY_PREFIX, decimal_text, store_key
from cardpanel.operators.windows import latest_per_key

FEATURE_FIELDS = ["feat_max_late_streak", "feat_pay_velocity", "critical_utilization_count"]
UPDATE_ORDER = ["as_of_period", "published_at", "update_id"]


def latest_updates(updates: DataFrame, order: Sequence[str] = UPDATE_ORDER) -> DataFrame:
    """Each user's winning update: greatest period, then latest publication, then id."""
    cols = ["user_id", *order, *[c for c in FEATURE_FIELDS if c not in order]]
    return latest_per_key(updates.select(*cols), ["user_id"], list(order))


def field_entries(fields: Sequence[str] = FEATURE_FIELDS) -> Column:
    """The columns ``fields`` as stored entries; missing values are written as 0."""
    return F.array(*[F.struct(F.lit(f).alias("name"),
                              decimal_text(F.coalesce(F.col(f).cast("double"), F.lit(0.0))).alias("value"))
                     for f in fields])


def encode_records(features: DataFrame, fields: Sequence[str] = FEATURE_FIELDS,
                   id_col: str = "user_id", keep: Sequence[str] = ()) -> DataFrame:
    """``record_key`` and the new ``fields`` array; missing values are written as 0.

    Columns named in ``keep`` are passed on.
    """
    return features.select(store_key(id_col).alias("record_key"), field_entries(fields).alias("new_fields"), *keep)


def merge_fields(old: Column, new: Column) -> Column:
    """Old fields not named in ``new``, followed by ``new`` (either may be null)."""
    new = F.coalesce(new, F.array().cast("array<struct<name:string,value:string>>"))
    old = F.coalesce(old, F.array().cast("array<struct<name:string,value:string>>"))
    new_names = F.transform(new, lambda f: f["name"])
    kept = F.filter(old, lambda f: ~F.array_contains(new_names, f["name"]))
    return F.concat(kept, new)


def upsert(store: DataFrame, records: DataFrame, saved_at: Column | None = None, change: str | None = None) -> DataFrame:
    """Merge encoded records (``record_key, new_fields``) into a store snapshot.

    A full outer join on the key: both sides hold one row per key, so neither
    side can be skewed by a hot user.  ``saved_at`` (now, by default) stamps
    only records whose fields change, so merging the same records again gives
    the same store.  ``change`` names a further column: ``added``, ``changed`` (a number of the record gets
    another value), ``same``, or null for records that the merge leaves alone.
    """
    j = store.select("record_key", "fields", "saved_at").join(records, "record_key", "full_outer")
    stamp = saved_at if saved_at is not None else F.current_timestamp().cast("timestamp_ntz")
    merged = merge_fields(F.col("fields"), F.col("new_fields"))
    same = F.array_sort("fields").eqNullSafe(F.array_sort(merged))
    if change:
        other = F.exists("new_fields", lambda f: ~F.try_element_at(F.map_from_entries("fields"), f["name"])
                         .try_cast("double").eqNullSafe(f["value"].try_cast("double")))
        j = j.withColumn(change, F.when(F.col("new_fields").isNull(), None).when(F.col("fields").isNull(), "added")
                         .when(other, "changed").otherwise("same"))
    return j.select("record_key", merged.alias("fields"), F.when(same, F.col("saved_at")).otherwise(stamp).alias("saved_at"),
                    *([change] if change else []))


def updates_as_of(requests: DataFrame, updates: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Each request with the update that its user's record showed when it arrived.

    Adds ``update``: of the user's updates published at or before ``received_at`` the greatest by
    ``UPDATE_ORDER``, with its features; null if there is none. Requests carry the id as text.

    The greatest update so far is a running maximum over a user's time line, cut into
    slices. What earlier slices leave is carried into each as a first update, so even a user with
    a large share of all rows is spread over one task per slice.
    """
    time_slice = lambda at: F.floor(F.unix_seconds(F.col(at).cast("timestamp")) / slice_seconds)
    version = F.struct(*UPDATE_ORDER, *FEATURE_FIELDS)
    # Updates take the requests' column names, so that only columns in use are moved.
    published = updates.select(F.col("user_id").cast("string").alias("user_id"), time_slice("published_at").alias("_slice"),
                               F.col("published_at").alias("received_at"), version.alias("update"))
    asked = requests.withColumns({"_slice": time_slice("received_at"), "_asked": F.lit(True)})
    earlier = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (published.select("user_id", "_slice", "update")
               .unionByName(asked.select("user_id", "_slice"), allowMissingColumns=True)
               .groupBy("user_id", "_slice").agg(F.max("update").alias("update"))
               .withColumn("update", F.max("update").over(earlier)).where("update IS NOT NULL"))
    # At the same moment an update comes before a request; what is carried comes first.
    so_far = Window.partitionBy("user_id", "_slice").orderBy("received_at", F.col("_asked").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    events = asked.unionByName(published, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    return events.withColumn("update", F.max("update").over(so_far)).where("_asked").select(*requests.columns, "update")


def store_rows(store: DataFrame) -> DataFrame:
    """One row per key and field: ``record_key, field, value``."""
    return store.select("record_key", F.inline("fields")).withColumnRenamed("name", "field")


def fields_json(fields: Column) -> Column:
    """The record as a JSON object of strings with keys sorted."""
    ordered = F.array_sort(fields, lambda a, b: F.when(a["name"] < b["name"], -1)
                           .when(a["name"] > b["name"], 1).otherwise(0))
    return F.to_json(F.map_from_entries(ordered))


def field_value(fields: Column, name: str) -> Column:
    """A stored field parsed as double; a missing field gives null."""
    m = F.map_from_entries(fields)
    return F.try_element_at(m, F.lit(name)).try_cast("double")


def lookup_status(user_id: Column, found: Column) -> Column:
    """400 for a null or empty id, 404 when no record matched, 200 otherwise."""
    return (F.when(user_id.isNull() | (user_id == ""), F.lit(400))
            .when(~found, F.lit(404)).otherwise(F.lit(200)))


def lookup(requests: DataFrame, store: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Attach the stored record to each request by its id text, verbatim.

    Adds ``status`` and ``fields`` (null unless found).  A left join on the key:
    hot ids on the request side are split by adaptive skew-join handling,
    while the store side holds one row per key.  The key holds the id, so only the key is moved
    and the id is read from it afterwards.
    """
    keyed = requests.withColumn("_key", store_key(user_col)).drop(user_col)
    j = keyed.join(store.select(F.col("record_key").alias("_key"), "fields"), "_key", "left") \
        .withColumn(user_col, F.substr("_key", F.lit(len(STORE_KEY_PREFIX) + 1)))
    return j.select(*requests.columns, "fields", lookup_status(F.col(user_col), F.col("fields").isNotNull()).alias("status"))
