"""Rounding rules used by the reports.

Reports round in two ways: half away from zero for display figures
(``round``), and half to even for medians and grid snapping (``rint``).
Percentages are computed in integer arithmetic so that exact halves round the
same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_up(col: Column, scale: int, precision: int = 10) -> Column:
    """Round a double half away from zero and type it as DECIMAL(precision, scale)."""
    return F.round(col.cast("double"), scale).cast(T.DecimalType(precision, scale))


def pct_half_up(numerator: Column, denominator: Column, decimals: int, precision: int) -> Column:
    """100 * numerator / denominator rounded half up, exactly; NULL when the denominator is 0.

    ``round(100 n / d, k) = floor((2 * 10^(k+2) * n + d) / (2 d)) / 10^k`` for n, d >= 0.
    """
    scale = 10 ** decimals
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    scaled = F.floor((n * F.lit(2 * 100 * scale) + d) / (d * 2))
    value = (scaled.cast("decimal(38,0)") / F.lit(scale)).cast(T.DecimalType(precision, decimals))
    return F.when(denominator > 0, value)


def rint_long(col: Column) -> Column:
    """Round half to even and type as BIGINT (rint can return -0.0, which casts to 0)."""
    return F.rint(col).cast("bigint")


def ratio_half_up(numerator: Column, denominator: Column, decimals: int, precision: int) -> Column:
    """numerator / denominator rounded half up to ``decimals``, exactly (both >= 0)."""
    scale = 10 ** decimals
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    scaled = F.floor((n * F.lit(2 * scale) + d) / (d * 2))
    value = (scaled.cast("decimal(38,0)") / F.lit(scale)).cast(T.DecimalType(precision, decimals))
    return F.when(denominator > 0, value)


def exact_median(df, value_col: str):
    """One-row DataFrame ``(n, median)``: the interpolated median of an integer column.

    Instead of gathering every value into one task, values are first counted
    per distinct value (a partial aggregate).  For counts the number of
    distinct values is at most sqrt(2 * total), so the running sum that finds
    the middle positions works on a small table.  ``median`` is a double; it
    is NULL on empty input.
    """
    from pyspark.sql import Window

    hist = df.groupBy(F.col(value_col).alias("v")).agg(F.count(F.lit(1)).alias("f"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("v", F.sum("f").over(w).alias("cum"), F.sum("f").over(Window.partitionBy()).alias("n"))
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.floor(F.col("n") / 2)
    agg = cum.agg(
        F.max("n").alias("n"),
        F.min(F.when(F.col("cum") > lo, F.col("v"))).alias("v_lo"),
        F.min(F.when(F.col("cum") > hi, F.col("v"))).alias("v_hi"),
    )
    return agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      ((F.col("v_lo") + F.col("v_hi")) / 2).cast("double").alias("median"))
