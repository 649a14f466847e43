"""Positional shifts (lags, leads, positions) along per-symbol time series.

A symbol's series is ordered by time across all days.  The obvious plan,
one window partitioned by symbol, sends a whole series to one task, and a
single hot symbol can hold a large share of all rows.  Here each series is
cut into segments (calendar months by default) and the window runs per
symbol and segment, whose size is bounded by the bar width (at most 86,400
one-second bars a day) rather than by the data volume.

Rows near a segment edge need values from neighbouring segments.  These rows
and as many beside them as their offsets span are windowed a second time per
symbol, and only there get their values.  No row crosses a symbol, and the
second window's input is bounded by a few rows for each symbol and segment;
most symbols trade so rarely that segments of a day would be edges for the
most part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_P, _N, _SEG, _IN = "_pos_in_seg", "_seg_rows", "_seg", "_inside"


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _orders(order) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in ([order] if isinstance(order, str) else order)]


def shift_series(df: DataFrame, *, key="symbol", order: Sequence = ("bar_ts",),
                 lags: Sequence[tuple[str, int, str]] = (),
                 leads: Sequence[tuple[str, int, str]] = (),
                 segment: Column | None = None,
                 reset_each_segment: bool = False) -> DataFrame:
    """Add lagged and leading copies of columns along each key's series.

    ``lags`` and ``leads`` are ``(source column, offset, output name)``.
    Offsets count rows, not time.  ``segment`` cuts each series into
    windows (default: by the first order column's calendar month).  With
    ``reset_each_segment`` offsets never cross a segment edge, which is the
    same as running the shift once per segment; segments are days then,
    unless given.
    """
    keys = _keys(key)
    orders = _orders(order)
    if segment is None:
        segment = F.to_date(orders[0]) if reset_each_segment else F.trunc(orders[0], "month")
    before = max([k for _, k, _ in lags], default=0)
    after = max([k for _, k, _ in leads], default=0)
    cols = df.columns

    def shifted(w):
        return [F.lag(src, k).over(w).alias(out) for src, k, out in lags] + \
               [F.lead(src, k).over(w).alias(out) for src, k, out in leads]

    def has(w, k_before, k_after):
        """Whether a row has so many rows before and after it."""
        return F.lag(F.lit(True), k_before, False).over(w) & F.lead(F.lit(True), k_after, False).over(w)

    out_names = [out for _, _, out in lags] + [out for _, _, out in leads]
    w = Window.partitionBy(*keys, _SEG).orderBy(*orders)
    cut = df.withColumn(_SEG, segment)
    if reset_each_segment or before + after == 0:
        return cut.select(*cols, *shifted(w)).select(*cols, *out_names)

    inner = cut.select(*cols, *shifted(w), has(w, before, after).alias(_IN)).where(_IN).select(*cols, *out_names)
    reach = before + after
    edges = cut.select(*cols, has(w, before, after).alias(_IN), has(w, reach, reach).alias("_far")).where("not _far")
    series = Window.partitionBy(*keys).orderBy(*orders)
    return inner.unionByName(edges.select(*cols, _IN, *shifted(series)).where(~F.col(_IN)).select(*cols, *out_names))


def series_position(df: DataFrame, *, key="symbol", order: Sequence = ("bar_ts",),
                    name: str = "seq", method: str = "row_number",
                    segment: Column | None = None) -> DataFrame:
    """Add each row's 1-based position within its key's series.

    ``method='rank'`` gives tied rows the same position (1 + the number of
    strictly earlier rows).  Positions are computed per segment and offset
    by the row counts of earlier segments, a table of one row per key and
    segment.
    """
    keys = _keys(key)
    orders = _orders(order)
    seg = segment if segment is not None else F.to_date(orders[0])
    cols = df.columns
    w = Window.partitionBy(*keys, _SEG).orderBy(*orders)
    fn = F.rank() if method == "rank" else F.row_number()
    b1 = df.withColumn(_SEG, seg).withColumn(_P, fn.over(w))
    counts = b1.groupBy(*keys, _SEG).agg(F.count(F.lit(1)).alias(_N))
    before = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _SEG, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias("_offset"))
    return (b1.join(offsets, [*keys, _SEG])
              .select(*cols, (F.col(_P) + F.col("_offset")).cast("bigint").alias(name)))
