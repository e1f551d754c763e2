"""Column and row profiles of a table: describe, missing and zero counts,
class shares, per-row statistics, box-plot numbers and correlations.

Per-column statistics are computed on a long ``(column, value)`` view grouped
by column; exact quartiles use the distributed percentile of
:mod:`cardpanel.operators.quantiles`, so no task holds a column's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpanel.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def long_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column, value)`` rows of the given numeric columns, value as double."""
    cols = list(cols or df.columns)
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in cols])))


def _summary(values: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    v = F.col("value")
    base = values.groupBy("column").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    if quartiles is None:
        quartiles = exact_quantiles(values, "value", ["column"], QUARTILES, out="_q")
    q = base.join(quartiles, "column", "left")
    return q.select("column", "count", "mean", "std", "min",
                    F.get("_q", 0).alias("p25"), F.get("_q", 1).alias("p50"),
                    F.get("_q", 2).alias("p75"), "max")


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    return _summary(long_values(df, cols))


def approx_describe_columns(df: DataFrame, cols: Sequence[str] | None = None,
                            accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_columns` with quartiles of bounded rank error (~1/accuracy)."""
    values = long_values(df, cols)
    quart = values.groupBy("column").agg(F.percentile_approx(
        F.col("value"), F.array(*[F.lit(x) for x in QUARTILES]), accuracy).alias("_q"))
    return _summary(values, quart)


def _missing(c: str, dtype: str) -> Column:
    m = F.col(c).isNull()
    if dtype in ("double", "float"):
        m = m | F.isnan(F.col(c))
    return m


def null_counts(df: DataFrame) -> DataFrame:
    """Rows with a null (or NaN) value per column, and the table's row count."""
    types = dict(df.dtypes)
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(c, types[c])).alias(c) for c in df.columns])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("missing"), F.col("_rows").alias("rows"))
        for c in df.columns])))


def zero_counts(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` columns with the most values equal to 0, ranked 1..k."""
    row = df.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in df.columns])
    long = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("zeros")) for c in df.columns])))
    w = Window.orderBy(F.col("zeros").desc(), F.col("column"))
    return long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count and share of each non-null label value."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")) \
        .agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.withColumn("share", F.col("count") / total)


def _present(cols: Sequence[str]) -> Column:
    """The row's non-null values of ``cols`` (a NaN is a value and propagates)."""
    return F.filter(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x.isNotNull())


def array_mean(arr: Column) -> Column:
    return F.when(F.size(arr) > 0,
                  F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / F.size(arr))


def array_std(arr: Column) -> Column:
    """Sample standard deviation of an array (two-pass), null below two values."""
    mean = array_mean(arr)
    ss = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return F.when(F.size(arr) > 1, F.sqrt(ss / (F.size(arr) - 1)))


def row_stats(wide: DataFrame, bill_cols: Sequence[str], pay_cols: Sequence[str],
              keep: Sequence[str] = ("id",)) -> DataFrame:
    """``avg_bill``, sample ``std_bill`` and ``avg_pay`` across columns of each row."""
    b, p = _present(bill_cols), _present(pay_cols)
    return wide.select(*keep, array_mean(b).alias("avg_bill"), array_std(b).alias("std_bill"),
                       array_mean(p).alias("avg_pay"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier count of ``value`` per ``by``."""
    rows = df.where(F.col(by).isNotNull() & F.col(value).isNotNull())
    n = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    q = n.join(exact_quantiles(rows, value, [by], QUARTILES, out="_q"), by, "inner")
    q = q.select(by, "n", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"),
                 F.get("_q", 2).alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    ext = rows.join(q.select(by, lo.alias("_lo"), hi.alias("_hi")), by, "inner").groupBy(by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"))
    return q.join(ext, by, "inner")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Null with fewer than two such rows or zero variance on either side; the
    diagonal is exactly 1 and the matrix exactly symmetric.
    """
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(b).cast("double"), F.col(a).cast("double")
            r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs.append(F.when(F.regr_count(y, x) >= 2, r).alias(f"{i}_{cols.index(b)}"))
    row = df.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col(name).alias("corr")))
    return row.select(F.inline(F.array(*cells)))
