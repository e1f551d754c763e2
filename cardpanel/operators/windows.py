"""Per-user window operators: trailing means and latest row per key.

Windows partition by the user and order by the period, so Spark sorts once
per user and shares the exchange with any aggregate on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _check_window(window: int) -> None:
    if not isinstance(window, int) or window < 1:
        raise ValueError(f"window must be an integer >= 1, got {window!r}")


def _present(value: str):
    return F.nanvl(F.col(value), F.lit(None).cast("double"))


def rolling_mean(df: DataFrame, value: str, window: int, key: str = "user_id",
                 order: str = "month_idx", out: str = "rolling_mean") -> DataFrame:
    """Mean of ``value`` over the row and up to ``window - 1`` rows before it.

    Null and NaN are skipped; the mean is null when the frame has no value.
    """
    _check_window(window)
    w = Window.partitionBy(key).orderBy(order).rowsBetween(1 - window, 0)
    return df.withColumn(out, F.avg(_present(value)).over(w))


def rolling_mean_full(df: DataFrame, value: str, window: int, key: str = "user_id",
                      order: str = "month_idx", out: str = "rolling_mean") -> DataFrame:
    """As :func:`rolling_mean`, but null until ``window`` present values fill the frame."""
    _check_window(window)
    w = Window.partitionBy(key).orderBy(order).rowsBetween(1 - window, 0)
    v = _present(value)
    return df.withColumn(out, F.when(F.count(v).over(w) == window, F.avg(v).over(w)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The greatest row per key by the ``order`` columns (descending tie-breaks).

    Implemented as a ``max_by`` aggregate over a struct of the ordering
    columns, which folds map-side, so a hot key never gathers its rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    row = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.max_by(row, order_struct).alias("_row"))
            .select(*keys, "_row.*"))
