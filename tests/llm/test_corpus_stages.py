"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline

TEXT = "one two three four five six seven eight nine ten"


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row int")


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [
        (7, TEXT, "a", 1), (3, TEXT.upper(), "b", 2), (3, TEXT.upper(), "b", 2),  # copies, one row repeated
        (0, "a text of its own that nobody else wrote", "c", 3),
        (None, "a text without an id", None, 4), (None, "and another one", None, 5), (None, "and another one", None, 5),
        (None, TEXT, None, 6), (5, "two texts", "f", 7), (5, "under one id", "f", 8),
        (9, None, "d", 6), (8, "", "e", None)])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids, key=lambda i: (i is None, i)) == [0, 3, 5, 5, 8, 9, None, None]


def test_texts_are_shuffled_once_for_join_and_repeats(spark):
    docs = documents(spark, [(1, TEXT, "a", 1), (2, TEXT, "b", 2)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2  # the documents and the ids that stay
