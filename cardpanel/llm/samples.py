"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                   keep: Column | None = None) -> DataFrame:
    """(text, label) of at most `per_class` documents with label 0 and as many with label 1.

    Chosen by a hash of doc_id, so the same rows give the same sample. `keep` restricts
    the label rows that may be learned from.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.where(keep) if keep is not None else known
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 0").orderBy(order, "doc_id").limit(per_class).unionByName(
        known.where("label = 1").orderBy(order, "doc_id").limit(per_class))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(order, "doc_id", "text").select("text", "label"))
