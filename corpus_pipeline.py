"""From raw documents to token ids, in stages.

Drops toxic and poor documents, keeps one document of each group of near copies,
drops what repeats benchmark passages, and encodes the rest. Every stage works on all
that its predecessor kept, is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpanel.llm import queries
from cardpanel.llm.byte_pairs import encode_documents
from cardpanel.llm.decontamination import benchmark_overlap
from cardpanel.llm.near_duplicates import near_duplicates
from cardpanel.llm.quality_classifier import fit_quality, score_quality
from cardpanel.llm.rows import keep_rows
from cardpanel.llm.toxicity import fit_severity, score_severity
from cardpanel.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model finds clean; those without text are."""
    model = fit_severity(docs, queries.table(spark, sf_dir, "labels"))
    return keep_rows(docs, lambda rows: score_severity(rows, model), "not toxic")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier predicts to be good."""
    model = fit_quality(docs, queries.table(spark, sf_dir, "labels"), ~queries.held_out())
    return keep_rows(docs, lambda rows: score_quality(rows, model), "predicted = 1")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: of those with an id the one with the smallest, if there are any.

    A document is its id and its text. Different texts without an id, or under the same
    id, are documents of their own; rows that repeat both are one.
    """
    id_or_zero = F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType)).alias("id")
    # No part is ever null, and one key serves join and repeats, so texts are shuffled once.
    key = [F.isnull("doc_id").alias("no_id"), id_or_zero, F.xxhash64("text").alias("text_hash")]
    names = ["no_id", "id", "text_hash"]
    first = near_duplicates(docs.select(F.struct(*key).alias("doc_id"), "text")).where("doc_id = component_id")
    first = materialize(first.select("doc_id.*").distinct(), "first-copies")
    return (docs.select(*key, F.struct("*").alias("row")).join(first, names, "left_semi")
            .dropDuplicates(names).select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which fewer than one word in twenty stands in a benchmark passage."""
    benchmark = queries.table(spark, sf_dir, "benchmark")
    return keep_rows(docs, lambda rows: benchmark_overlap(rows, benchmark), ~queries.is_contaminated())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
