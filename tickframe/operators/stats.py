"""Counts, rankings, clean-up and approximate summaries over trade ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.text import scrub_text
from tickframe.functions.time import floor_time
from tickframe.operators.bars import VWAP_BARS_SQL

TRADE_COLUMNS = ["symbol", "trade_date", "ts", "price", "size", "g127", "corr", "cond", "ex"]


def distinct_symbols(ticks: DataFrame) -> DataFrame:
    return ticks.select("symbol").distinct()


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per distinct trade row, NULL equal to NULL.

    Rows are shuffled before they are compared, as few are repeats: a well
    packed file holds far more rows than one task can keep in memory.  The
    shuffle is on every column but the price, whose equal values may differ in
    their bits, so a hot symbol spreads over all tasks."""
    rows = ticks.select(*TRADE_COLUMNS)
    return rows.repartition(*(c for c in TRADE_COLUMNS if c != "price")).distinct()


def drop_trade_flags(ticks: DataFrame) -> DataFrame:
    """Keep symbol, date, time, price and size; no row is filtered."""
    return ticks.select("symbol", "trade_date", "ts", "price", "size")


def filter_symbols(ticks: DataFrame, symbols) -> DataFrame:
    """The rows of the given symbols, compared exactly; pushed to the scan."""
    return ticks.where(F.col("symbol").isin(list(symbols)))


def symbol_volumes(ticks: DataFrame) -> DataFrame:
    """Per symbol: total non-NULL shares and number of rows."""
    return ticks.groupBy("symbol").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("tick_count"))


def top_symbols_by_volume(ticks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with most shares; ties broken by symbol.

    ``limit`` after ``orderBy`` plans as a top-k: each task keeps only its
    best ``k`` rows, so nothing unbounded reaches one task.
    """
    top = symbol_volumes(ticks).orderBy(F.desc("volume"), F.asc("symbol")).limit(k)
    w = Window.orderBy(F.desc("volume"), F.asc("symbol"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "volume", "tick_count")


def head_rows(ticks: DataFrame, n: int = 1000, order=None) -> DataFrame:
    """The first ``n`` rows in a fixed order, NULLs first, numbered by rank."""
    order = order or ["symbol", "ts", "price", "size", "g127", "corr", "cond", "ex", "trade_date"]
    sort = [F.col(c).asc_nulls_first() for c in order]
    top = ticks.select(*TRADE_COLUMNS).orderBy(*sort).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*sort)).cast("int").alias("rank"), *TRADE_COLUMNS)


def symbol_tick_counts(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("tick_count"))


def bar_counts_by_symbol(ticks: DataFrame, bars: DataFrame, features: DataFrame) -> DataFrame:
    """Per symbol: ticks, bars and complete feature rows (0 when none)."""
    return bar_counts_from(symbol_tick_counts(ticks), bars, features)


def bar_counts_from(tick_counts: DataFrame, bars: DataFrame, features: DataFrame) -> DataFrame:
    """Joins per-symbol tick counts with bar and feature-row counts; all
    three sides are one row per symbol."""
    tc = tick_counts
    bc = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_count"))
    fc = features.groupBy("symbol").agg(F.count(F.lit(1)).alias("feature_rows"))
    return (tc.join(bc, "symbol", "left").join(fc, "symbol", "left")
              .select("symbol", "tick_count",
                      F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count"),
                      F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows")))


def daily_counts(ticks: DataFrame) -> DataFrame:
    """Per trade date: active symbols, rows, shares and one-second bars.

    One scan: ticks are reduced map-side to one row per date, symbol and
    second, then rolled up to symbols and to dates.  A second is a bar when
    it holds a tick with a price and a size; a trade's time falls on its
    trade date, so each bar belongs to exactly one date.
    """
    usable = F.col("price").isNotNull() & ~F.isnan("price") & F.col("size").isNotNull()
    fine = ticks.groupBy("trade_date", "symbol", floor_time("ts").alias("bar_ts")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("v"), F.count(F.when(usable, 1)).alias("u"))
    is_bar = (F.col("u") > 0) & F.col("bar_ts").isNotNull() & (F.to_date("bar_ts") == F.col("trade_date"))
    per_symbol = fine.groupBy("trade_date", "symbol").agg(
        F.sum("n").alias("n"), F.sum("v").alias("v"), F.count(F.when(is_bar, 1)).alias("bars"))
    return per_symbol.groupBy("trade_date").agg(
        F.count("symbol").alias("symbols"), F.sum("n").alias("tick_count"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("volume"),
        F.sum("bars").cast("bigint").alias("bar_count"))


def scrubbed_symbols(ticks: DataFrame) -> DataFrame:
    return distinct_symbols(ticks).select("symbol", scrub_text("symbol").alias("scrubbed"))


def approx_distinct_symbols_by_day(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per date (1% standard error)."""
    return ticks.groupBy("trade_date").agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_estimate"))


def approx_trade_size_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile size per symbol from a mergeable
    quantile sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = (ticks.where(F.col("size").isNotNull()).groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("symbol", "n", F.col("q")[0].cast("bigint").alias("size_p50"),
                      F.col("q")[1].cast("bigint").alias("size_p90"),
                      F.col("q")[2].cast("bigint").alias("size_p99"))


def heavy_symbols(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all shares traded.

    Per-symbol volumes are exact (partial aggregation makes them cheap); the
    grand total is a scalar subquery evaluated once.
    """
    vols = ticks.groupBy("symbol").agg(F.sum("size").alias("volume"))
    total = ticks.select(F.sum("size")).scalar()
    return (vols.where(F.col("volume") >= F.lit(share) * total)
                .select("symbol", F.col("volume").cast("double").alias("volume_estimate")))


# Oracle statements for tests, over tables registered under their names.
_TRADE_COLS_SQL = ", ".join(TRADE_COLUMNS)

DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM ticks"

DEDUPE_TICKS_SQL = f"SELECT DISTINCT {_TRADE_COLS_SQL} FROM ticks"

DROP_TRADE_FLAGS_SQL = "SELECT symbol, trade_date, ts, price, size FROM ticks"

FILTER_SYMBOLS_SQL = f"SELECT {_TRADE_COLS_SQL} FROM ticks WHERE symbol IN ('ZQX', 'AAAA')"

TOP_SYMBOLS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY volume DESC, symbol) AS INTEGER) AS rank, symbol, volume, tick_count
FROM (SELECT symbol, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume, count(*) AS tick_count
      FROM ticks GROUP BY symbol) t
QUALIFY rank <= 10
"""

HEAD_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY symbol NULLS FIRST, ts NULLS FIRST, price NULLS FIRST,
       size NULLS FIRST, g127 NULLS FIRST, corr NULLS FIRST, cond NULLS FIRST, ex NULLS FIRST,
       trade_date NULLS FIRST) AS INTEGER) AS rank, {_TRADE_COLS_SQL}
FROM ticks QUALIFY rank <= 1000
"""

SCRUB_TEXT_SQL = "SELECT DISTINCT symbol, translate(symbol, '[]'' ', '') AS scrubbed FROM ticks"

DAILY_COUNTS_SQL = f"""
WITH d AS (SELECT trade_date, count(DISTINCT symbol) AS symbols, count(*) AS tick_count,
                  CAST(coalesce(sum(size), 0) AS BIGINT) AS volume
           FROM ticks GROUP BY trade_date),
b AS (SELECT CAST(bar_ts AS DATE) AS trade_date, count(*) AS bar_count FROM ({VWAP_BARS_SQL}) v GROUP BY 1)
SELECT d.trade_date, d.symbols, d.tick_count, d.volume, coalesce(b.bar_count, 0) AS bar_count
FROM d LEFT JOIN b USING (trade_date)
"""

DAILY_SYMBOL_VOLUME_SQL = """
SELECT symbol, trade_date, count(*) AS tick_count, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
       CASE WHEN sum(size) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND size IS NOT NULL) <> 0 THEN
         CAST(sum(CAST(round(price * 10000) AS HUGEINT) * size)
              FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND size IS NOT NULL) AS DOUBLE)
         / CAST(sum(size) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND size IS NOT NULL) * 10000 AS DOUBLE)
       END AS vwap
FROM ticks GROUP BY symbol, trade_date
"""


def flag_prints(ticks: DataFrame, factor: float = 10.0, accuracy: int = 1000) -> DataFrame:
    """Every trade row with ``reason`` (NULL for a clean print); see
    :func:`suspect_prints` for the rules."""
    price_ok = F.col("price").isNotNull() & ~F.isnan("price")
    medians = (ticks.where(price_ok & (F.col("price") > 0))
               .groupBy("symbol", "trade_date")
               .agg(F.percentile_approx("price", 0.5, accuracy).alias("_median")))
    joined = ticks.select(*TRADE_COLUMNS).join(medians, ["symbol", "trade_date"], "left")
    reason = (F.when(~price_ok | F.col("size").isNull(), F.lit("missing"))
               .when((F.col("price") <= 0) | (F.col("size") <= 0), F.lit("zero"))
               .when(F.col("corr") > 0, F.lit("corrected"))
               .when((F.col("price") >= F.col("_median") * factor) | (F.col("price") * factor <= F.col("_median")),
                     F.lit("scale")))
    return joined.withColumn("reason", reason).select(*TRADE_COLUMNS, "reason")


def clean_prints(ticks: DataFrame, factor: float = 10.0) -> DataFrame:
    """The trade rows :func:`suspect_prints` does not flag."""
    return flag_prints(ticks, factor).where(F.col("reason").isNull()).select(*TRADE_COLUMNS)


def suspect_prints(ticks: DataFrame, factor: float = 10.0, accuracy: int = 1000) -> DataFrame:
    """Trade rows unfit for bars, with the first reason that applies:
    ``missing`` (NULL or NaN price, NULL size), ``zero`` (price or size not
    above 0), ``corrected`` (corr above 0) or ``scale`` (price at least
    ``factor`` times above or below the symbol's median price that day).

    The daily medians come from a mergeable quantile sketch per symbol and
    day, combined map-side, so a busy symbol-day is never gathered into
    one task; the median table (one row per symbol and day) joins back.
    """
    return flag_prints(ticks, factor, accuracy).where(F.col("reason").isNotNull())
