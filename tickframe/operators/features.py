"""Lagged features and next-bar labels over per-symbol bar series.

All shifts count bars, not seconds: gaps are never filled, so a lag may be
minutes or days old.  Shifts never cross symbols.  The heavy lifting is in
:func:`tickframe.operators.series.shift_series`, which keeps a hot symbol
from landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.bars import MEAN_BARS_SQL, VWAP_BARS_SQL, mean_bars, vwap_bars
from tickframe.operators.series import shift_series

N_LAGS = 10


def lag_columns(cols=("price", "volume"), n: int = N_LAGS) -> list[str]:
    return [f"{c}_lag_{k}" for c in cols for k in range(1, n + 1)]


def lag_features(bars: DataFrame, cols=("price", "volume"), n: int = N_LAGS,
                 reset_daily: bool = False) -> DataFrame:
    """Add ``<col>_lag_1..n`` for each column, all bars kept."""
    lags = [(c, k, f"{c}_lag_{k}") for c in cols for k in range(1, n + 1)]
    return shift_series(bars, lags=lags, reset_each_segment=reset_daily)


def lead_labels(bars: DataFrame, cols=("price", "volume"), reset_daily: bool = False) -> DataFrame:
    """Add the next bar's values as ``<col>_label``."""
    return shift_series(bars, leads=[(c, 1, f"{c}_label") for c in cols],
                        reset_each_segment=reset_daily)


def direction(current, following):
    """1 when the following value is strictly higher, 0 when not, NULL
    when either is missing (NaN counts as missing)."""
    cur = F.col(current) if isinstance(current, str) else current
    nxt = F.col(following) if isinstance(following, str) else following
    known = cur.isNotNull() & nxt.isNotNull() & ~F.isnan(cur) & ~F.isnan(nxt)
    return F.when(known, (nxt > cur).cast("int"))


def direction_labels(bars: DataFrame) -> DataFrame:
    """Add ``price_dir_label`` and ``volume_dir_label`` from the next bar."""
    led = shift_series(bars, leads=[("price", 1, "_next_price"), ("volume", 1, "_next_volume")])
    return led.select(*bars.columns,
                      direction("price", "_next_price").alias("price_dir_label"),
                      direction("volume", "_next_volume").alias("volume_dir_label"))


def complete_rows(df: DataFrame, cols=None) -> DataFrame:
    """Rows whose columns are all non-NULL and, for doubles, not NaN."""
    cols = cols or df.columns
    types = dict(df.dtypes)
    conds = []
    for c in cols:
        conds.append(F.col(c).isNotNull())
        if types[c] in ("double", "float"):
            conds.append(~F.isnan(F.col(c)))
    return df.where(reduce(lambda a, b: a & b, conds))


FEATURE_COLUMNS = (["symbol", "bar_ts", "price", "volume"] + lag_columns()
                   + ["price_label", "volume_label"])


def bar_features(bars: DataFrame, n: int = N_LAGS, reset_daily: bool = False) -> DataFrame:
    """Lags 1..n of price and volume plus next-bar labels, complete rows only."""
    lags = [(c, k, f"{c}_lag_{k}") for c in ("price", "volume") for k in range(1, n + 1)]
    leads = [("price", 1, "price_label"), ("volume", 1, "volume_label")]
    shifted = shift_series(bars, lags=lags, leads=leads, reset_each_segment=reset_daily)
    cols = ["symbol", "bar_ts", "price", "volume"] + [o for _, _, o in lags] + ["price_label", "volume_label"]
    return complete_rows(shifted.select(*cols))


def build_features(ticks: DataFrame, interval="1 second", n: int = N_LAGS,
                   reset_daily: bool = False, bars: DataFrame | None = None) -> DataFrame:
    """The flagship: volume-weighted bars, ten lags of price and volume and
    the next bar's values, keeping only complete rows.  A caller that has
    stored the bars of ``ticks`` gives them as ``bars``, so that they are not
    made again."""
    return bar_features(vwap_bars(ticks, interval) if bars is None else bars, n, reset_daily)


def mean_bar_lags(ticks: DataFrame, n: int = 2, interval="1 second") -> DataFrame:
    """Unweighted bars with ``n`` lags of price and size; leading bars kept."""
    bars = mean_bars(ticks, interval)
    lags = [("avg_price", k, f"price_lag_{k}") for k in range(1, n + 1)] + \
           [("tot_size", k, f"size_lag_{k}") for k in range(1, n + 1)]
    return shift_series(bars, order=("bar_ts", "trade_date"), lags=lags)


TRAINING_COLUMNS = ["symbol", "bar_ts", "price", "price_lag_1", "price_lag_2", "price_lag_3",
                    "volume", "volume_lag_1", "volume10k", "volume10k_lag_1",
                    "price_dir_label", "volume_dir_label"]


def scale_volume(df: DataFrame, divisor: float = 10000.0) -> DataFrame:
    """Add ``volume10k`` and ``volume10k_lag_1`` (volume over ``divisor``)."""
    return (df.withColumn("volume10k", F.col("volume") / F.lit(divisor))
              .withColumn("volume10k_lag_1", F.col("volume_lag_1") / F.lit(divisor)))


def labelled_bars(bars: DataFrame, volume_lags: int = 1) -> DataFrame:
    """Every bar with three lags of price, one or more of volume, scaled volume
    with one lag and both direction labels, which are NULL on a symbol's last
    bar."""
    earlier = [f"volume_lag_{k}" for k in range(1, volume_lags + 1)]
    lags = [("price", k, f"price_lag_{k}") for k in (1, 2, 3)] + [("volume", k, name) for k, name in enumerate(earlier, 1)]
    leads = [("price", 1, "_next_price"), ("volume", 1, "_next_volume")]
    shifted = shift_series(bars, lags=lags, leads=leads)
    return scale_volume(shifted).select(
        "symbol", "bar_ts", "price", "price_lag_1", "price_lag_2", "price_lag_3",
        "volume", *earlier, "volume10k", "volume10k_lag_1",
        direction("price", "_next_price").alias("price_dir_label"),
        direction("volume", "_next_volume").alias("volume_dir_label"))


def training_rows(bars: DataFrame) -> DataFrame:
    """The model's training table from bars: complete labelled rows only."""
    return complete_rows(labelled_bars(bars))


def build_training_set(ticks: DataFrame, interval="1 second") -> DataFrame:
    return training_rows(vwap_bars(ticks, interval))


def _lag_sql(cols=("price", "volume"), n: int = N_LAGS) -> str:
    return ", ".join(f"lag({c}, {k}) OVER w AS {c}_lag_{k}" for c in cols for k in range(1, n + 1))


def _complete_sql(cols, doubles) -> str:
    return " AND ".join([f"{c} IS NOT NULL" for c in cols] + [f"NOT isnan({c})" for c in doubles])


_FEATURE_DOUBLES = ["price"] + [f"price_lag_{k}" for k in range(1, N_LAGS + 1)] + ["price_label"]

# Oracle statements for tests: the same definitions written as plain SQL
# with one window per symbol.
LAG_FEATURES_SQL = f"""
WITH bars AS ({VWAP_BARS_SQL})
SELECT symbol, bar_ts, price, volume, {_lag_sql()}
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
"""

LEAD_LABELS_SQL = f"""
WITH bars AS ({VWAP_BARS_SQL})
SELECT symbol, bar_ts, price, volume,
       lead(price) OVER w AS price_label, lead(volume) OVER w AS volume_label
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
"""

DIRECTION_LABELS_SQL = f"""
WITH bars AS ({VWAP_BARS_SQL}),
s AS (SELECT *, lead(price) OVER w AS np, lead(volume) OVER w AS nv
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts))
SELECT symbol, bar_ts, price, volume,
       CASE WHEN price IS NOT NULL AND np IS NOT NULL THEN CAST(np > price AS INTEGER) END AS price_dir_label,
       CASE WHEN volume IS NOT NULL AND nv IS NOT NULL THEN CAST(nv > volume AS INTEGER) END AS volume_dir_label
FROM s
"""

BUILD_FEATURES_SQL = f"""
WITH bars AS ({VWAP_BARS_SQL}),
s AS (SELECT symbol, bar_ts, price, volume, {_lag_sql()},
             lead(price) OVER w AS price_label, lead(volume) OVER w AS volume_label
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts))
SELECT * FROM s WHERE {_complete_sql(FEATURE_COLUMNS, _FEATURE_DOUBLES)}
"""

BUILD_FEATURES_DAILY_RESET_SQL = BUILD_FEATURES_SQL.replace(
    "PARTITION BY symbol ORDER BY", "PARTITION BY symbol, CAST(bar_ts AS DATE) ORDER BY")

INCREMENTAL_BUILD_FEATURES_SQL = f"""
SELECT * FROM ({BUILD_FEATURES_SQL}) f WHERE bar_ts >= TIMESTAMP '2011-06-01 00:00:00'
"""

MEAN_BAR_LAGS_SQL = f"""
WITH bars AS ({MEAN_BARS_SQL})
SELECT symbol, trade_date, bar_ts, avg_price, tot_size,
       lag(avg_price, 1) OVER w AS price_lag_1, lag(avg_price, 2) OVER w AS price_lag_2,
       lag(tot_size, 1) OVER w AS size_lag_1, lag(tot_size, 2) OVER w AS size_lag_2
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts, trade_date)
"""

BUILD_TRAINING_SET_SQL = f"""
WITH bars AS ({VWAP_BARS_SQL}),
s AS (SELECT symbol, bar_ts, price,
             lag(price, 1) OVER w AS price_lag_1, lag(price, 2) OVER w AS price_lag_2,
             lag(price, 3) OVER w AS price_lag_3, volume, lag(volume, 1) OVER w AS volume_lag_1,
             volume / 10000.0 AS volume10k, lag(volume, 1) OVER w / 10000.0 AS volume10k_lag_1,
             lead(price) OVER w AS np, lead(volume) OVER w AS nv
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts))
SELECT symbol, bar_ts, price, price_lag_1, price_lag_2, price_lag_3, volume, volume_lag_1,
       volume10k, volume10k_lag_1,
       CAST(np > price AS INTEGER) AS price_dir_label, CAST(nv > volume AS INTEGER) AS volume_dir_label
FROM s
WHERE {_complete_sql(["price", "price_lag_1", "price_lag_2", "price_lag_3", "volume", "volume_lag_1", "np", "nv"],
                     ["price", "price_lag_1", "price_lag_2", "price_lag_3", "np"])}
"""

SORT_SERIES_SQL = f"""
SELECT symbol, bar_ts, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS seq, price, volume
FROM ({VWAP_BARS_SQL}) b ORDER BY symbol, bar_ts
"""

SQL_SYMBOL_SERIES_SQL = f"SELECT * FROM ({VWAP_BARS_SQL}) b WHERE symbol = 'ZQX' ORDER BY bar_ts"

BAR_COUNTS_BY_SYMBOL_SQL = f"""
WITH t AS (SELECT symbol, count(*) AS tick_count FROM ticks GROUP BY symbol),
b AS (SELECT symbol, count(*) AS bar_count FROM ({VWAP_BARS_SQL}) v GROUP BY symbol),
f AS (SELECT symbol, count(*) AS feature_rows FROM ({BUILD_FEATURES_SQL}) x GROUP BY symbol)
SELECT t.symbol, t.tick_count, coalesce(b.bar_count, 0) AS bar_count, coalesce(f.feature_rows, 0) AS feature_rows
FROM t LEFT JOIN b USING (symbol) LEFT JOIN f USING (symbol)
"""
