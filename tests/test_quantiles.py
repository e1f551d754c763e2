"""Distributed exact percentiles equal Spark's single-buffer percentile aggregate."""

import random

import pytest
from pyspark.sql import functions as F

from cardpanel.operators.quantiles import exact_quantiles

FRACTIONS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("slice_values", [3, 1_000_000])
def test_matches_percentile_aggregate(spark, slice_values):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(700)]          # many ties
    rows += [("b", rnd.random()) for _ in range(500)]                       # distinct values
    rows += [("c", 4.0)] + [("d", float(x)) for x in (1, 2, 3, 4)]          # tiny groups
    rows += [("e", None), ("e", 2.5)]
    rows += [("f", 1e9 + rnd.random()) for _ in range(300)]                 # close together
    rows += [("g", rnd.choice([-1, 1]) * 10 ** rnd.uniform(-9, 12)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(df, "v", ["g"], FRACTIONS, slice_values=slice_values).collect()}
    want = {r["g"]: r["q"] for r in df.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(f) for f in FRACTIONS])).alias("q")).collect()}
    assert set(got) == set(want)
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12, abs=1e-12)
    assert got["d"][3] == 2.5


def test_weighted_rows(spark):
    df = spark.createDataFrame([("m", 1.0, 3), ("m", 2.0, 1), ("m", 5.0, 2)], "g string, v double, n long")
    expanded = spark.createDataFrame([("m", 1.0)] * 3 + [("m", 2.0)] + [("m", 5.0)] * 2, "g string, v double")
    got = exact_quantiles(df, "v", ["g"], FRACTIONS, weight="n").first()["quantiles"]
    want = expanded.agg(F.percentile("v", F.array(*[F.lit(f) for f in FRACTIONS]))).first()[0]
    assert got == pytest.approx(want, rel=1e-12)
