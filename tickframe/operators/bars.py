"""Aggregating trade ticks into time bars.

Bars are the one place where raw ticks meet a shuffle.  Spark's partial
aggregation combines ticks map-side, so only one partial row per symbol and
bar leaves each task; a hot symbol is spread over every task that read it.

Prices are summed as integer price units (ten-thousandths of a dollar by
default) times shares, and what finer prices have beyond that in a second sum.
Integer sums do not depend on the order in which ticks arrive, and the second
sum is exactly 0 for prices of up to four decimals, so the price of such a bar
is bit-for-bit the same whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.time import floor_time, interval_seconds

PRICE_SCALE = 10_000
MAX_WHOLE_PRICE = 1e7


def price_units(price: Column, scale: int = PRICE_SCALE) -> Column:
    """Price in whole units of ``1/scale`` dollar; 0 for prices too high to
    be summed as whole numbers."""
    return F.when(F.abs(price) < MAX_WHOLE_PRICE, F.round(price * F.lit(float(scale))).try_cast("bigint")).otherwise(0)


def price_rest(price: Column, scale: int = PRICE_SCALE) -> Column:
    """What :func:`price_units` leaves of a price, in dollars."""
    return price - price_units(price, scale) / F.lit(float(scale))


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that can enter a bar: non-NULL, non-NaN price and non-NULL size."""
    price = F.col("price")
    return ticks.where(price.isNotNull() & ~F.isnan(price) & F.col("size").isNotNull())


def bar_sums(ticks: DataFrame, interval="1 second", scale: int = PRICE_SCALE,
             keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Per key and bar: ``value_units`` = sum(units * size), ``value_rest``
    (dollars times shares that whole units leave) and ``volume``.

    These additive sums are what incremental and streaming jobs keep, since
    partial sums merge by plain addition.
    """
    width = interval_seconds(interval)
    t = usable_ticks(ticks)
    return (t.groupBy(*[F.col(k) for k in keys], floor_time("ts", width).alias("bar_ts"))
             .agg(F.sum(price_units(F.col("price"), scale) * F.col("size")).alias("value_units"),
                  F.sum(price_rest(F.col("price"), scale) * F.col("size")).alias("value_rest"),
                  F.sum("size").alias("volume")))


def bar_sums_with_counts(ticks: DataFrame, interval="1 second", scale: int = PRICE_SCALE) -> DataFrame:
    """Per symbol and bar: all rows (``n``), usable rows (``u``) and the VWAP
    sums over usable rows, from one scan; bars are the rows with ``u > 0``."""
    width = interval_seconds(interval)
    price = F.col("price")
    usable = price.isNotNull() & ~F.isnan(price) & F.col("size").isNotNull()
    return ticks.groupBy("symbol", floor_time("ts", width).alias("bar_ts")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(usable, 1)).alias("u"),
        F.sum(F.when(usable, price_units(price, scale) * F.col("size"))).alias("value_units"),
        F.sum(F.when(usable, price_rest(price, scale) * F.col("size"))).alias("value_rest"),
        F.sum(F.when(usable, F.col("size"))).alias("volume"))


def vwap_from_sums(volume: str = "volume", scale: int = PRICE_SCALE) -> Column:
    """Volume-weighted price from the columns of :func:`bar_sums`; NULL when
    ``volume`` is 0."""
    shares = F.col(volume)
    whole = F.col("value_units").cast("double") / (shares * F.lit(scale)).cast("double")
    return F.when(shares != 0, whole + F.col("value_rest") / shares)


def vwap_bars(ticks: DataFrame, interval="1 second", scale: int = PRICE_SCALE) -> DataFrame:
    """Volume-weighted bars per symbol: ``symbol, bar_ts, price, volume``.

    Ticks with a missing price or size are ignored; repeated ticks each
    count; ``price`` is NULL when the bar's volume is 0.
    """
    sums = bar_sums(ticks, interval, scale)
    return sums.select("symbol", "bar_ts",
                       vwap_from_sums(scale=scale).alias("price"),
                       "volume")


def mean_bars(ticks: DataFrame, interval="1 second") -> DataFrame:
    """Unweighted bars per symbol, trade date and bar:
    ``symbol, trade_date, bar_ts, avg_price, tot_size``."""
    width = interval_seconds(interval)
    t = usable_ticks(ticks)
    return (t.groupBy("symbol", "trade_date", floor_time("ts", width).alias("bar_ts"))
             .agg(F.avg("price").alias("avg_price"), F.sum("size").alias("tot_size")))


VWAP_BARS_SQL = """
SELECT symbol,
       date_trunc('second', ts) AS bar_ts,
       CASE WHEN sum(size) <> 0 THEN
         CAST(sum(CAST(round(price * 10000) AS BIGINT) * size) AS DOUBLE)
         / CAST(CAST(sum(size) AS BIGINT) * 10000 AS DOUBLE) END AS price,
       CAST(sum(size) AS BIGINT) AS volume
FROM ticks
WHERE price IS NOT NULL AND NOT isnan(price) AND size IS NOT NULL
GROUP BY 1, 2
"""

VWAP_BARS_HOURLY_SQL = VWAP_BARS_SQL.replace("date_trunc('second', ts)", "date_trunc('hour', ts)")

MEAN_BARS_SQL = """
SELECT symbol, trade_date, date_trunc('second', ts) AS bar_ts,
       avg(price) AS avg_price, CAST(sum(size) AS BIGINT) AS tot_size
FROM ticks
WHERE price IS NOT NULL AND NOT isnan(price) AND size IS NOT NULL
GROUP BY 1, 2, 3
"""
