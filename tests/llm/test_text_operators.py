"""Corpus operators against plain Python versions, on small texts made up for these tests."""

import collections
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpanel.llm import byte_pairs, decontamination, licences, near_duplicates, quality_classifier, quality_rules, toxicity
from cardpanel.llm.components import connected_components
from cardpanel.llm.rows import keep_rows

DOCUMENTS = "doc_id long, text string, lang string, n_words string"


def documents(spark, texts):
    """With a column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "x") for i, t in enumerate(texts)], DOCUMENTS)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeghiostu") for _ in range(rng.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    base = [prose(rng, n) for n in (40, 80, 200, 300)]
    copies = []
    for text in base:
        for edits in (0, 1, 1, 2, 3, 6, 9):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = prose(rng, 1)
            copies.append(" ".join(words))
    passage = prose(rng, 30)
    return [None, "", " \n ", "one", "one", "One two", "Été 日本 é", "a\x00b c", *base, *copies,
            *(f"{prose(rng, 60)} {passage}" for _ in range(12)), prose(rng, 60_000), "same words " * 40]


def test_near_duplicates_equal_all_pairs(spark, odd_texts):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, odd_texts)).collect()}
    sets = []
    for text in odd_texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(sets))] == group


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 102), (102, 101), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in (100, 101, 102)}


def test_benchmark_overlap_equals_a_plain_search(spark, odd_texts):
    rng = random.Random(4)
    long_item, short_item = prose(rng, 40), "three short words"
    words = long_item.split()
    texts = [*odd_texts, f"x {' '.join(words[5:30])} y", " ".join(words[:12]), " ".join(words[:13]).upper(), "Three, short; words!", long_item]
    items = [("b", long_item), ("a", short_item), ("c", None), ("d", ""), (None, "one"), ("a", long_item)]
    found = decontamination.benchmark_overlap(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in found:
        document, hit, named = cut(texts[row.doc_id]), set(), set()
        for name, text in items:
            item = cut(text)
            if name and item:
                size = min(13, len(item))
                windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)}
                for i in range(len(document) - size + 1):
                    if tuple(document[i:i + size]) in windows:
                        hit |= set(range(i, i + size))
                        named.add(name)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(document), len(hit), sorted(named))
        assert {i for s in row.spans for i in range(s.start, s.end)} == hit


def test_a_large_benchmark_takes_several_passes(spark, monkeypatch):
    rng = random.Random(5)
    items = [(str(i), prose(rng, 20)) for i in range(6)]
    texts = [f"{items[0][1]} {items[5][1]}", items[3][1], "nothing"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    once = sorted(map(str, decontamination.benchmark_overlap(documents(spark, texts), benchmark).collect()))
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 150)
    assert sorted(map(str, decontamination.benchmark_overlap(documents(spark, texts), benchmark).collect())) == once
    assert "item_ids=['0', '5']" in once[0]


def test_token_ids_equal_the_tokenizers_library(spark, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = [*odd_texts, "it's we're 's 'll''s !'s don't", "a <|endoftext|> b<|endoftext|><|endof", "\r\n\t x  y ", "a" * 300, " ='" * 50,
             *("".join(rng.choice("ab'sterldvm  \n\t1.é<|>x 日😀") for _ in range(40)) for _ in range(300))]
    for row in byte_pairs.encode_documents(documents(spark, texts), path, decoded=True).collect():
        text = texts[row.doc_id] or ""
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected and row.n_tokens == len(expected)
        assert row.decoded == library.decode(expected, skip_special_tokens=False) == text


def test_greedy_pieces_are_checked(spark):
    codec = byte_pairs.BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = [prose(random.Random(i), 1).encode() for i in range(500)]
    assert codec.encode_pieces(pieces) == [codec._merge(p) for p in pieces]


def test_quality_counts_equal_plain_python(spark, odd_texts):
    texts = [*odd_texts, "a b\na b\n\n \na b \n", "x # y $$ <b> " * 5]
    for row in quality_rules.judge_quality(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_menus_are_poor_also_among_texts_full_of_symbols(spark):
    rng = random.Random(3)
    texts = [prose(rng, 120) for _ in range(90)]
    texts += [" | ".join(prose(rng, 60).split()) for _ in range(5)]  # made-up menus
    texts += [re.sub(" ", " #$%& ", prose(rng, 60)) for _ in range(5)]  # made-up noise
    kept = {r.doc_id for r in quality_rules.judge_quality(documents(spark, texts)).where("kept").collect()}
    assert kept == set(range(90))


def test_notices_are_found_by_likeness(spark):
    texts = ["Intro.\nLicensed under the Apache License, Version 2.0.\nMore text.", "released under the MIT license", None, "",
             "The licence was under discussion for years.", "This work is licensed under\nthe GNU General Public License,\nversion 3.\n\nEnd."]
    found = {r.doc_id: [n.licence for n in r.notices] for r in licences.find_notices(documents(spark, texts)).collect()}
    assert found == {0: ["Apache-2.0"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: ["GPL-3.0"]}


def test_notices_inside_longer_lines_and_of_common_licences(spark):
    texts = {  # made-up documents around usual wordings
        "2020 Foo Bar. Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "All of our photos are licensed under CC BY-NC-SA 4.0 unless a caption under them says otherwise.": ["CC-BY-NC-SA-4.0"],
        "Foo 1.2, Copyright Bar. Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
        "provided that the following conditions are met: 1. Keep this.": ["BSD-2-Clause"],
        "foo.c: This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or any later version. Bye.": ["GPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This work is licensed under the GNU General Public License.": ["GPL"],
        "This work is licensed under the GNU General Public License, version 1.": ["GPL"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": ["MPL"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.": ["MPL-2.0"],
        "This work is in the public domain of ideas, and use in source code is free.": []}
    rows = licences.find_notices(documents(spark, list(texts))).collect()
    assert {list(texts)[r.doc_id]: [n.licence for n in r.notices] for r in rows} == texts


@pytest.fixture(scope="module")
def labelled(spark):
    """Mild insults stand for toxic text, and shouted symbols for poor text."""
    rng = random.Random(8)
    rows, labels = [(0, None), (1, "")], []
    for i in range(2, 400):
        text, toxic, poor = prose(rng, rng.randint(5, 80)), i % 4 == 0, i % 5 == 0
        words = text.split()
        for _ in range(rng.randint(1, 6) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["nincompoop", "nincompoops", "blockhead"]))
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if poor else " ".join(words)))
        labels.append((i, int(not poor), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_severity_on_unseen_documents(spark, labelled):
    texts, labels = labelled
    model = toxicity.fit_severity(texts, labels.where("doc_id < 300"))
    found = toxicity.score_severity(texts, model).where("doc_id >= 300 or doc_id < 2").collect()
    assert all(r.toxic == (r.doc_id >= 300 and r.doc_id % 4 == 0) for r in found)
    assert all(0 <= r.severity <= 3 for r in found)
    kept = keep_rows(texts.withColumn("toxic", F.lit(5)), lambda rows: toxicity.score_severity(rows, model), "not toxic")
    assert kept.columns == ["doc_id", "text", "toxic"] and kept.where("doc_id % 4 = 0 and doc_id > 1").count() == 0


def test_models_without_labels_reject_nothing_and_say_nothing(spark, labelled):
    texts, labels = labelled
    assert toxicity.score_severity(texts, toxicity.fit_severity(texts, labels.limit(0))).where("toxic").count() == 0
    scores = quality_classifier.score_quality(texts, quality_classifier.fit_quality(texts, labels.limit(0)))
    assert scores.where("score <> 0.5").count() == 0


def test_quality_on_held_out_documents(spark, labelled):
    texts, labels = labelled
    model = quality_classifier.fit_quality(texts, labels, F.col("doc_id") < 300)
    found = quality_classifier.score_quality(texts, model).where("doc_id >= 300").collect()
    right = [r.predicted == (r.doc_id % 5 != 0) for r in found]
    assert sum(right) >= 0.97 * len(right)


def test_vocabulary_letters_cover_all_bytes():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = byte_pairs.byte_letters()
    assert sorted(letters.values()) == list(range(256)) and letters.keys() <= vocabulary.keys()


def test_regular_long_words_stay_apart(spark):
    """The word of Thue and Morse and its complement agree in many sums of powers."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    coded = byte_pairs.encode_documents(documents(spark, texts).coalesce(1), decoded=True).orderBy("doc_id").collect()
    assert [r.decoded for r in coded] == texts
    assert len({r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}) == 2


def test_near_copies_without_an_id_are_linked(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(5, " ".join(words)), (None, " ".join([*words[:-1], "other"])), (9, "a text of its own")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in found) == [(False, 5), (False, 9), (True, 5)]
