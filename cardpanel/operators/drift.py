"""Population Stability Index (PSI) between an expected and an actual sample.

Buckets come from the expected side: ``buckets + 1`` linearly interpolated
percentiles from its minimum to its maximum (or fixed edges).  A value goes
to the last bucket whose lower edge it reaches, ``least(#edges <= v, buckets)
- 1``, so repeated edges are handled; values outside the edges fall in no
bucket but still count in their side's denominator.  A share of exactly 0
becomes 0.0001 and the log is natural.

Everything is grouped: one PSI per group key (a model, a feature, a model and
day ...), with the edges of each group computed once and joined back.  The
edge table has one small row per group and is left to adaptive execution to
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpanel.functions.columns import psi_status
from cardpanel.operators.quantiles import exact_quantiles

ZERO_SHARE = 0.0001
EDGE_DECIMALS = 10


def _fractions(buckets: int) -> Column:
    return F.array(*[F.lit(i / buckets) for i in range(buckets + 1)])


def quantile_edges(expected: DataFrame, value: str, keys: Sequence[str], buckets: int = 10,
                   decimals: int | None = EDGE_DECIMALS, weight: str | None = None) -> DataFrame:
    """Exact interpolated percentile edges of ``value`` per group.

    ``weight`` names an integral count column when rows are pre-aggregated
    ``(value, count)`` pairs.  The percentiles are computed without gathering
    a group in one task (:func:`cardpanel.operators.quantiles.exact_quantiles`).
    """
    fractions = [i / buckets for i in range(buckets + 1)]
    edges = exact_quantiles(expected, value, keys, fractions, weight=weight, out="edges")
    if decimals is not None:
        edges = edges.withColumn("edges", F.transform("edges", lambda e: F.round(e, decimals)))
    return edges


def approx_quantile_edges(expected: DataFrame, value: str, keys: Sequence[str],
                          buckets: int = 10, accuracy: int = 10000) -> DataFrame:
    """Approximate percentile edges (rank error about ``1 / accuracy``), bounded memory."""
    return expected.groupBy(*keys).agg(
        F.percentile_approx(F.col(value), _fractions(buckets), accuracy).alias("edges"))


def fixed_edges(lo: float = 0.0, hi: float = 100.0, buckets: int = 10) -> Column:
    return F.array(*[F.lit(lo + (hi - lo) * i / buckets) for i in range(buckets + 1)])


def bucket_index(value: Column, edges: Column, buckets: int) -> Column:
    """Bucket of ``value`` on ``edges``; null when outside the first..last edge."""
    inside = (value >= F.element_at(edges, 1)) & (value <= F.element_at(edges, -1))
    idx = F.least(F.size(F.filter(edges, lambda e: e <= value)), F.lit(buckets)) - 1
    return F.when(inside, idx)


def psi_by_group(expected: DataFrame, actual: DataFrame, value: str,
                 expected_keys: Sequence[str], actual_keys: Sequence[str] | None = None,
                 buckets: int = 10, edges: DataFrame | None = None,
                 weight: str | None = None) -> DataFrame:
    """PSI of ``actual`` against ``expected`` per group.

    ``expected_keys`` group the expected side and pick the edges; the actual
    side is grouped by ``actual_keys`` (a superset, e.g. model and day).  Null
    and NaN values must be removed by the caller.  Returns one row per actual
    group that has at least one value: keys, ``actual_rows``,
    ``expected_rows`` and ``psi`` (null when the group has no expected values).
    With ``weight``, both sides are ``(value, count)`` rows of that count column.

    Both sides are tagged, unioned, bucketed against the edges and counted in
    a single aggregation, one row per group with the counts of all its buckets (totals
    include values outside the edges).
    """
    expected_keys = list(expected_keys)
    actual_keys = list(actual_keys) if actual_keys is not None else list(expected_keys)
    if not expected_keys:
        # One expected population for every actual group: give it a constant key.
        expected, actual = expected.withColumn("_all", F.lit(0)), actual.withColumn("_all", F.lit(0))
        if edges is not None:
            edges = edges.withColumn("_all", F.lit(0))
        out = psi_by_group(expected, actual, value, ["_all"], ["_all"] + actual_keys, buckets, edges,
                           weight)
        return out.drop("_all")
    if edges is None:
        edges = quantile_edges(expected, value, expected_keys, buckets, weight=weight)
    extra = [k for k in actual_keys if k not in expected_keys]
    w = (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w")
    e = expected.select(*expected_keys,
                        *[F.lit(None).cast(actual.schema[k].dataType).alias(k) for k in extra],
                        F.col(value).alias("_v"), w, F.lit("e").alias("_side"))
    a = actual.select(*expected_keys, *extra, F.col(value).alias("_v"), w, F.lit("a").alias("_side"))
    both = e.unionByName(a).join(edges, expected_keys, "left")
    both = both.withColumn("bucket", bucket_index(F.col("_v"), F.col("edges"), buckets))
    in_bucket = lambda i: F.coalesce(F.sum(F.when(F.col("bucket") == i, F.col("_w"))), F.lit(0))
    counts = both.groupBy(*actual_keys, "_side").agg(
        F.sum("_w").alias("_n"), F.array(*map(in_bucket, range(buckets))).alias("_counts"))
    side = lambda name, keys: counts.where(F.col("_side") == name).select(
        *keys, F.col("_n").alias(f"{name}_n"), F.col("_counts").alias(f"{name}_counts"))
    g = side("a", actual_keys).join(side("e", expected_keys), expected_keys, "left")

    def shares(name):
        return F.transform(f"{name}_counts", lambda c: F.when(c == 0, F.lit(ZERO_SHARE)).otherwise(c / F.col(f"{name}_n")))

    terms = F.zip_with(shares("a"), shares("e"), lambda x, y: (x - y) * F.log(x / y))
    return g.select(*actual_keys, F.col("a_n").alias("actual_rows"), F.col("e_n").alias("expected_rows"),
                    F.aggregate(terms, F.lit(0.0), lambda total, term: total + term).alias("psi"))


def with_status(df: DataFrame, psi_col: str = "psi", status_col: str = "status") -> DataFrame:
    return df.withColumn(status_col, psi_status(psi_col))


def drop_missing(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is neither null nor NaN."""
    return df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
