"""Exact, linearly interpolated percentiles that never gather a group in one task.

Spark's exact ``percentile`` aggregate merges each group's distinct values in
one buffer.  Here values are first folded to ``(group, value, count)`` and cut into
slices by a function that keeps their order.  The slices' counts tell which of them hold a
wanted rank, for all groups and fractions at once, and only the values of those are
ordered, each slice on its own.  A slice that still holds too many values is cut again.
The interpolation is Spark's: with ``pos = p * (n - 1)``,
``(ceil - pos) * v[floor] + (pos - floor) * v[ceil]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpanel.session import materialize

#: Wanted slices sent to all tasks at most; more are joined by a shuffle.
BROADCAST_SLICES = 10_000
#: Distinct values that one task orders at most.
SLICE_VALUES = 1_000_000
#: Slices per step of the logarithm at first, and of each slice that is cut again.
SLICES = 1024


def exact_quantiles(df: DataFrame, value: str, keys: Sequence[str], fractions: Sequence[float],
                    weight: str | None = None, out: str = "quantiles", slice_values: int = SLICE_VALUES) -> DataFrame:
    """One row per group with ``out``: the exact interpolated percentiles, in order.

    Nulls are ignored and NaN counts as the largest value; ``weight`` names an integral count
    column of pre-aggregated rows.  Groups without values are absent.
    """
    keys, v = list(keys), F.col("_v")
    rows = (df.where(F.col(value).isNotNull()).groupBy(*keys, (F.col(value).cast("double") + 0.0).alias("_v"))
            .agg((F.sum(weight) if weight else F.count(F.lit(1))).cast("long").alias("_c")))
    if not weight:
        rows = materialize(rows, "value-counts")
    # As SQL text: one short call per fraction instead of dozens.
    positions = [f"((_total - 1) * {float(f)!r}D)" for f in fractions]
    ranks = [(f"floor({p})", f"ceil({p})") for p in positions]

    # A slice is known by its first rank in the group.
    rows = rows.withColumns({"_first": F.lit(0).cast("long"), "_total": F.lit(None).cast("long")})
    size = F.floor(SLICES * F.log1p(F.abs(v)))
    cut = F.when(F.isnan(v), F.lit(2 ** 63 - 1)).when(v < 0, -size).otherwise(size)
    while True:
        rows = rows.withColumn("_cut", cut)
        group = Window.partitionBy(*keys, "_first")
        before = F.coalesce(F.sum("_n").over(group.orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        slices = (rows.groupBy(*keys, "_first", "_cut")
                  .agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_distinct"), F.max("_total").alias("_total"),
                       F.min("_v").alias("_low"), F.max("_v").alias("_high"))
                  .withColumns({"_total": F.coalesce("_total", F.sum("_n").over(group)), "_start": F.col("_first") + before}))
        held = " OR ".join(f"{r} BETWEEN _start AND _start + _n - 1" for pair in ranks for r in pair)
        wanted = materialize(slices.where(held).drop("_n"), "value-slices")
        n, largest = wanted.agg(F.count(F.lit(1)), F.max("_distinct")).first()
        rows = (rows.drop("_total", "_low", "_high").join(F.broadcast(wanted) if n <= BROADCAST_SLICES else wanted,
                                                          [*keys, "_first", "_cut"])
                .select(*keys, "_v", "_c", F.col("_start").alias("_first"), "_total", "_low", "_high"))
        if (largest or 0) <= slice_values:
            break
        share = F.try_divide(v / 2 - F.col("_low") / 2, F.col("_high") / 2 - F.col("_low") / 2)
        cut = F.floor(F.coalesce(share, F.lit(0.0)) * SLICES)  # a single value needs no cut

    inside = Window.partitionBy(*keys, "_first").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_rank", F.col("_first") + F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    found = rows.groupBy(*keys).agg(F.max("_total").alias("_total"), *[
        F.expr(f"max(IF({r} BETWEEN _rank AND _rank + _c - 1, _v, NULL)) AS _{end}{i}")
        for i, pair in enumerate(ranks) for end, r in zip(("low", "high"), pair)])
    between = [f"IF({low} = {high} OR _low{i} = _high{i}, _low{i}, ({high} - {p}) * _low{i} + ({p} - {low}) * _high{i})"
               for i, (p, (low, high)) in enumerate(zip(positions, ranks))]
    return found.select(*keys, F.expr(f"array({', '.join(between)})").alias(out))
