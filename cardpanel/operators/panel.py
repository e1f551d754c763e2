"""The long statement panel: cleaning, validation, reshaping.

The panel holds one row per ``(user_id, month_idx)``.  Real feeds repeat rows,
send conflicting versions of a cycle and carry out-of-range periods; the
functions here turn such a feed into per-cycle cells and per-user histories
with a fixed, bounded shape (at most ``max_period + 1`` cells per user), so no
step ever gathers an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpanel.sources.tables import BILL_COLS, PAY_COLS

MAX_PERIOD = 11
PERIODS = MAX_PERIOD + 1


def valid_periods(statements: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """Rows whose ``month_idx`` lies in ``0..max_period`` (pushed to the scan)."""
    return statements.where(F.col("month_idx").between(0, max_period))


def _all_equal(c: str) -> Column:
    """Within a group: every value of ``c`` is null, or none is and all are equal.

    ``min == max`` is exact for doubles too: Spark orders NaN above every
    number and NaN equals NaN, so a NaN next to a number makes min != max.
    """
    n = F.count(F.lit(1))
    return (F.count(c) == 0) | ((F.count(c) == n) & (F.min(c) == F.max(c)))


def statement_cells(statements: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """One row per valid ``(user_id, month_idx)`` cell of the feed.

    ``single`` is true when every row of the cell is identical (exact repeats
    collapse); a cell holding two different rows makes its user conflicting.
    ``bill_amt``/``pay_amt`` are the cell's amounts when ``single``; ``label_hi``
    and ``label_lo`` are the largest and smallest non-null labels of the cell.
    This is a partial (map-side combined) aggregate, so a hot key's repeats
    are folded before the shuffle.
    """
    return (valid_periods(statements, max_period)
            .groupBy("user_id", "month_idx")
            .agg((_all_equal("bill_amt") & _all_equal("pay_amt") & _all_equal("is_default"))
                 .alias("single"),
                 F.min("bill_amt").alias("bill_amt"),
                 F.min("pay_amt").alias("pay_amt"),
                 F.max("is_default").alias("label_hi"),
                 F.min("is_default").alias("label_lo")))


def user_histories(cells: DataFrame, periods: int = PERIODS, more: Sequence[Column] = ()) -> DataFrame:
    """Pivot the cells of each user into one fixed-width row; ``more`` are further aggregates.

    Columns: ``clean`` (no conflicting cell), ``period_mask`` (bit k set when the
    user has a cell for period k), ``as_of_period`` (largest period),
    ``first_label`` (largest label of the smallest period with a label), and
    ``bill_m{k}`` / ``pay_m{k}`` for every period k (null when absent).
    """
    aggs = [
        F.bool_and("single").alias("clean"),
        F.bit_or(F.expr("shiftleft(1, month_idx)")).alias("period_mask"),
        F.max("month_idx").alias("as_of_period"),
        F.min_by("label_hi", F.when(F.col("label_hi").isNotNull(), F.col("month_idx")))
         .alias("first_label"),
    ]
    aggs += [F.max(F.when(F.col("month_idx") == k, F.col("bill_amt"))).alias(f"bill_m{k}")
             for k in range(periods)]
    aggs += [F.max(F.when(F.col("month_idx") == k, F.col("pay_amt"))).alias(f"pay_m{k}")
             for k in range(periods)]
    return cells.groupBy("user_id").agg(*aggs, *more)


def clean_histories(statements: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """Histories of the users whose valid cells are all single (the kept panel)."""
    hist = user_histories(statement_cells(statements, max_period), max_period + 1)
    return hist.where("clean").drop("clean")


def clean_panel(statements: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """The kept long panel: valid periods, exact repeats once, conflicting users out.

    One row per ``(user_id, month_idx)`` with the original amounts and label.
    The user's verdict is a window over the user's (at most ``max_period + 1``)
    cells, so the exchange on the user is shared with later per-user windows.
    """
    cells = statement_cells(statements, max_period)
    kept = F.bool_and("single").over(Window.partitionBy("user_id"))
    return (cells.withColumn("_kept", kept).where("_kept")
            .select("user_id", "month_idx", "bill_amt", "pay_amt",
                    F.col("label_hi").alias("is_default")))


def axis_mask(histories: DataFrame) -> Column:
    """Bit mask of the shared period axis: periods present for any kept user.

    Returned as a scalar subquery, evaluated once per query; Spark reuses the
    histories' shuffle for it instead of recomputing the panel.
    """
    return histories.select(F.bit_or("period_mask")).scalar()


def axis_array(mask_col: str, max_period: int = MAX_PERIOD) -> Column:
    """The sorted periods whose bit is set in the bit-mask column ``mask_col``."""
    return F.expr(f"filter(sequence(0, {int(max_period)}), m -> (({mask_col} >> m) & 1) = 1)")


def validate_panel(panel: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """Count the panel's rule violations in one pass.

    Returns one row: ``rows``, ``bad_period_rows`` (outside ``0..max_period``),
    ``bad_label_rows`` (label not 0/1) and ``duplicate_keys`` (keys held by
    more than one row).  ``assert_valid_panel`` raises on any violation.
    """
    per_key = panel.groupBy("user_id", "month_idx").agg(F.count(F.lit(1)).alias("n"))
    dup = per_key.agg(F.count_if(F.col("n") > 1).alias("duplicate_keys"))
    head = panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("month_idx") < 0) | (F.col("month_idx") > max_period))
         .alias("bad_period_rows"),
        F.count_if(F.col("is_default").isNull() | ~F.col("is_default").isin(0, 1))
         .alias("bad_label_rows"))
    return head.select("*", dup.select("duplicate_keys").scalar().alias("duplicate_keys"))


def assert_valid_panel(report_row) -> None:
    bad = {k: report_row[k] for k in ("bad_period_rows", "bad_label_rows", "duplicate_keys")
           if report_row[k]}
    if bad:
        raise ValueError(f"panel breaks its rules: {bad}")


def enforce_panel_schema(panel: DataFrame) -> DataFrame:
    """Cast to the panel's storage types (validate first: TINYINT casts can overflow)."""
    return panel.select(F.col("user_id").cast("bigint"),
                        F.col("month_idx").cast("tinyint"),
                        F.col("bill_amt").cast("double"),
                        F.col("pay_amt").cast("double"),
                        F.col("is_default").cast("tinyint"))


def wide_to_long(wide: DataFrame, bill_cols=BILL_COLS, pay_cols=PAY_COLS,
                 user_col: str = "user_id", target_col: str = "is_default") -> DataFrame:
    """Unpivot paired column families into one row per (user, position).

    ``month_idx`` is the zero-based position in ``bill_cols``; payments pair by
    position.  Pass the columns oldest first if periods must read forward in
    time.  Nulls are kept as nulls.
    """
    if len(bill_cols) != len(pay_cols):
        raise ValueError("bill and payment families differ in length")
    pairs = F.array(*[F.struct(F.lit(i).alias("month_idx"), F.col(b).alias("bill_amt"),
                               F.col(p).alias("pay_amt"))
                      for i, (b, p) in enumerate(zip(bill_cols, pay_cols))])
    return (wide.select(F.col(user_col).alias("user_id"), F.col(target_col).alias("is_default"),
                        F.inline(pairs))
            .select("user_id", "month_idx", "bill_amt", "pay_amt", "is_default"))


def long_to_wide(panel: DataFrame, periods: int = PERIODS, fill: float | None = 0.0) -> DataFrame:
    """One row per user with ``bill_m{k}``/``pay_m{k}`` per period (gaps as ``fill``)."""
    aggs = []
    for name in ("bill", "pay"):
        for k in range(periods):
            v = F.max(F.when(F.col("month_idx") == k, F.col(f"{name}_amt")))
            if fill is not None:
                v = F.coalesce(F.nanvl(v, F.lit(fill)), F.lit(fill))
            aggs.append(v.alias(f"{name}_m{k}"))
    return panel.groupBy("user_id").agg(*aggs)


def sort_panel(panel: DataFrame) -> DataFrame:
    return panel.orderBy("user_id", "month_idx")


def head_rows(df: DataFrame, n: int, *order) -> DataFrame:
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def normalize_columns(df: DataFrame, rename: dict | None = None) -> DataFrame:
    """Lower-case and trim column names, spaces to '_', ``id`` to ``user_id``."""
    rename = {"id": "user_id"} if rename is None else rename
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    names = [rename.get(n, n) for n in names]
    return df.toDF(*names)


LABEL_CANDIDATES = ("default_payment_next_month", "default_flag", "target")


def resolve_target(columns, candidates=LABEL_CANDIDATES, strategy: str = "names") -> str:
    """Find the label column: by fallback names, or by substring ('contains')."""
    cols = list(columns)
    if strategy == "names":
        for c in candidates:
            if c in cols:
                return c
    else:
        for c in cols:
            if "default" in c or "target" in c or c == "y":
                return c
    raise KeyError(f"no label column among {cols}")


def select_column_family(df: DataFrame, substring: str) -> list[str]:
    """Names of the repeated-measure columns containing ``substring``, in table order."""
    return [c for c in df.columns if substring in c]


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows with ``rows`` = number of different rows sharing the key."""
    distinct_rows = df.dropDuplicates()
    return distinct_rows.withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy(key)))


def slot_aggregates(max_period: int = MAX_PERIOD) -> list[Column]:
    """Per-user aggregates that keep one mergeable slot per period.

    For every period k and field f: the row count ``n_k``, the non-null count,
    the minimum and the maximum.  They merge across partial inputs (map-side
    combine, streaming state), and :func:`histories_from_slots` turns them
    into the same histories as :func:`user_histories`.
    """
    aggs = []
    for k in range(max_period + 1):
        at = F.col("month_idx") == k
        aggs.append(F.count_if(at).alias(f"n_{k}"))
        for f in ("bill_amt", "pay_amt", "is_default"):
            v = F.when(at, F.col(f))
            aggs += [F.count(v).alias(f"c_{f}_{k}"), F.min(v).alias(f"lo_{f}_{k}"),
                     F.max(v).alias(f"hi_{f}_{k}")]
    return aggs


def histories_from_slots(slots: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """Histories (see :func:`user_histories`) from per-user slot aggregates."""
    def same(f, k):
        c, n = F.col(f"c_{f}_{k}"), F.col(f"n_{k}")
        return (c == 0) | ((c == n) & (F.col(f"lo_{f}_{k}") == F.col(f"hi_{f}_{k}")))

    ks = range(max_period + 1)
    present = {k: F.col(f"n_{k}") > 0 for k in ks}
    single = [~present[k] | (same("bill_amt", k) & same("pay_amt", k) & same("is_default", k))
              for k in ks]
    clean = single[0]
    for s in single[1:]:
        clean = clean & s
    mask = F.lit(0)
    for k in ks:
        mask = mask + F.when(present[k], F.lit(1 << k)).otherwise(F.lit(0))
    as_of = F.greatest(*[F.when(present[k], F.lit(k)) for k in ks])
    first = F.coalesce(*[F.when(F.col(f"c_is_default_{k}") > 0, F.col(f"hi_is_default_{k}"))
                         for k in ks])
    cols = [F.col("user_id"), clean.alias("clean"), mask.alias("period_mask"),
            as_of.alias("as_of_period"), first.alias("first_label")]
    cols += [F.col(f"lo_bill_amt_{k}").alias(f"bill_m{k}") for k in ks]
    cols += [F.col(f"lo_pay_amt_{k}").alias(f"pay_m{k}") for k in ks]
    return slots.select(*cols)
