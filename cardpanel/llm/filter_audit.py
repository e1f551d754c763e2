"""What each filter of a chain removes, for every order in which the chain can run.

Documents are counted once by the set of filters that they fail. The step at which a
set leaves the chain is a min-plus product: of the filters that it fails, the least
position in the order. That step says where the set's documents are counted as removed,
and which of its other filters had nothing left to do.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACES = " \t\n\x0b\f\r"
#: Name of the filter that removes texts which a document with a smaller id has too.
COPIES = "E"


def text_filters(text: Column, fewest_words: int = 200, distinct_percent: int = 50, capital_percent: int = 3,
                 symbols: str = "#$%&*|") -> dict[str, Column]:
    """Conditions that fail a text: A few words, B repeated words, C many capitals, D symbols."""
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.split(trimmed, f"[{SPACES}]+")  # one empty word if there is none
    return {"A": (F.size(words) < fewest_words) | (trimmed == "") & F.lit(fewest_words > 0),
            "B": 100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > capital_percent * F.length(text),
            "D": text.rlike(f"[{re.escape(symbols)}]")}


def count_failures(documents: DataFrame, labels: DataFrame, filters: Mapping[str, Column], part: str = "lang") -> DataFrame:
    """Documents per part and set of failed filters: part, failed (bit i: filter i), n, good, toxic.

    The filters' order is that of `filters`, then `COPIES`, which fails a document whose text
    stands under a smaller doc_id anywhere in the table. A null text is an empty one, a null
    part an empty string. Rows that repeat id and text are no copies of each other; rows without an id
    are copies only of those with one. Only ids, hashes and flags are shuffled, and rows
    that agree are folded before, so a text that fills a third of the table is no burden.
    """
    text = F.coalesce("text", F.lit(""))
    failed = F.lit(0)
    for i, condition in enumerate(filters.values()):
        failed = failed + F.when(condition, 1 << i).otherwise(0)
    rows = documents.select(F.col("doc_id").alias("id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"),
                            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"))
    flags = (labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("string").alias("key"))
             .agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                  F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")))
    # Rows without an id find no label; their texts' hashes spread them over the tasks.
    rows = rows.withColumn("key", F.coalesce(F.col("id").cast("string"), F.concat(F.lit("none "), F.hex("content"))))
    same = ["content", "part", "failed", "good", "toxic"]
    rows = (rows.join(flags, "key", "left").fillna(0, ["good", "toxic"])
            .groupBy("key", "id", *same).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*same).agg(F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first")))
    least = F.min("first").over(Window.partitionBy("content"))
    rows = rows.withColumn("originals", F.when(least.isNull(), F.col("n")).when(F.col("first") == least, F.col("n_first")).otherwise(0))
    kinds = F.array(F.struct("failed", F.col("originals").alias("n")),
                    F.struct((F.col("failed") + (1 << len(filters))).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))
    return (rows.select("part", "good", "toxic", F.inline(kinds)).where("n > 0").groupBy("part", "failed")
            .agg(F.sum("n").alias("n"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic")))


def removal_steps(fails: np.ndarray, position: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each set of failed filters leaves each order; the number of filters if it stays.

    `fails` has a row per set, `position` a row per order with each filter's place in it.
    """
    filters = fails.shape[1]
    return (np.where(fails, 0, filters)[None] + position[:, None]).min(2).clip(max=filters)


def audit_orders(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step, from the result of `count_failures`.

    kept: documents left after the step. removed: those that it takes. redundant: those that fail its
    filter and were gone before. unique_fails: those that fail no other filter. good_lost and
    toxic_lost: removed ones with that label. shapley: what the step's filter removes in all
    orders together. Without documents there are no parts and no rows.
    """
    k = len(names)
    orders = np.array(list(permutations(range(k))))
    position = np.argsort(orders, 1)

    def audit(table: pa.Table) -> pa.Table:
        failed, weights = table["failed"].to_numpy(), np.stack([table[c].to_numpy() for c in ("n", "good", "toxic")], 1)
        fails = (failed[:, None] >> np.arange(k) & 1).astype(bool)
        removed = np.zeros((len(orders), k + 1, 3), np.int64)
        np.add.at(removed, (np.arange(len(orders))[:, None], removal_steps(fails, position)), weights[None])
        taken = removed[:, :k, 0]
        fail_any = weights[:, 0] @ fails
        fail_only = weights[:, 0] @ (fails & (fails.sum(1) == 1)[:, None])
        columns = {"kept": weights[:, 0].sum() - taken.cumsum(1), "removed": taken, "redundant": fail_any[orders] - taken,
                   "unique_fails": fail_only[orders], "good_lost": removed[:, :k, 1], "toxic_lost": removed[:, :k, 2],
                   "shapley": np.take_along_axis(taken, position, 1).sum(0)[orders]}
        return pa.table({"part": pa.repeat(table["part"][0], orders.size),
                         "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], k),
                         "step": np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders)),
                         **{name: values.ravel().astype(np.int64) for name, values in columns.items()}})

    return counts.groupBy("part").applyInArrow(
        audit, "part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")
