"""Corpus jobs over a folder of tables: documents, labels, benchmark and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpanel.llm import (byte_pairs, decontamination, filter_audit, html_text, licences, near_duplicates, packing,
                           quality_classifier, quality_rules as rules, toxicity, url_filter, warc)
from cardpanel.session import materialize

#: A document is contaminated if at least one word in so many stands in a benchmark passage.
CONTAMINATED_ONE_IN = 20
#: One label in four is never learned from: those whose id has this remainder.
FOLDS, HELD_OUT = 4, 2
#: Hosts with a path whose pages, and those of their subdomains, are allowed or blocked.
ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and which items."""
    found = decontamination.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    coded = byte_pairs.encode_documents(table(spark, folder, "documents"), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest doc_id."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of each document's toxicity, learned from the labels."""
    documents = table(spark, folder, "documents")
    return toxicity.score_severity(documents, toxicity.fit_severity(documents, table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from three quarters of the labels."""
    documents = table(spark, folder, "documents")
    model = quality_classifier.fit_quality(documents, table(spark, folder, "labels"), ~held_out())
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = table(spark, folder, "pages")
    return html_text.extract_text(pages, html_text.fit_extractor(pages)).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS).select(
        "page_id", "host", "path", "rule", "verdict")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document: their licences in order of name, and the notices themselves."""
    found = licences.find_notices(table(spark, folder, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances to the language and verdict of the quality rules per document."""
    return rules.judge_quality(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read these back and list their records."""
    pages = table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = warc.read_bundles(materialize(warc.write_bundles(pages), "archives"), payloads=False)
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = packing.cut_documents(table(spark, folder, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes at each step of each order, by language."""
    filters = filter_audit.text_filters(F.coalesce("text", F.lit("")))
    counts = filter_audit.count_failures(table(spark, folder, "documents"), table(spark, folder, "labels"), filters)
    return filter_audit.audit_orders(counts, [*filters, filter_audit.COPIES])
