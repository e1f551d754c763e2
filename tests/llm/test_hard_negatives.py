"""Hard negatives against a plain search over all pairs, on made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from cardpanel.llm.hard_negatives import (bit_planes, from_planes, mine_hard_negatives, scores, subset_sums)

SCHEMA = "embedding array<float>, vec_id long, label int, rank string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain(rows, every, positives=5, negatives=3):
    usable = {}
    for vector, i, label, _ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable.setdefault(i, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = set()
    for a in usable:
        if a % every:
            continue
        label, vector = usable[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind) for i, (kind, other) in usable.items() if i != a)
        for p_score, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 50 * -p_score <= 100 * -r[0] <= 95 * -p_score][:negatives]
            found |= {(a, p, k + 1, i, -p_score, -score) for k, (score, i, _) in enumerate(fits)}
    return found


def mined(spark, rows, every):
    table = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0)
    assert table.columns == COLUMNS
    found = [tuple(r) for r in table.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_lookups_give_inner_products():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-300, 300, (50, 16)), rng.integers(-300, 300, (7, 16))
    packed = bit_planes(rows, 10)
    assert (from_planes(packed) == rows).all()
    assert (scores(subset_sums(anchors), packed) == rows @ anchors.T).all()


def test_equals_a_search_over_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.3, (6, 12))
    rows = [([float(x) for x in centres[i % 6] + rng.normal(0, 0.2, 12)], i, int(rng.integers(0, 4)), "x") for i in range(5000)]
    # Many equal vectors under one label and some under others: ties go by id.
    rows += [([0.5] * 12, i, 1 if i % 3 else 2, "x") for i in range(5000, 5400)]
    found = mined(spark, rows, 250)
    assert found == plain(rows, 250) and found


def test_odd_rows(spark):
    good = [([1.0, 0.0], 0, 1, "x"), ([1.0, 0.5], 2, 1, "x"), ([0.75, 0.0], 3, 2, "x"), ([0.25, 0.0], 4, 2, "x"),
            ([0.75], 6, 3, "x"), ([-1.0, 0.0], 8, None, "x"), ([2.0 ** 20, 1.0], 5, 1, "x")]
    odd = [(None, 10, 1, "x"), ([1.0, None], 12, 1, "x"), ([math.nan, 1.0], 14, 2, "x"), ([math.inf, 1.0], 16, 2, "x"),
           ([0.8, 0.0], None, 2, None)]
    found = mined(spark, good + odd + good[:3], 2)
    assert found == plain(good, 2)
    assert {r[3] for r in found if r[:2] == (0, 2)} == {3, 6}


def test_empty_table(spark):
    assert mined(spark, [], 1) == set()
