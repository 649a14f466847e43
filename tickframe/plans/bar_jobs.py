"""Jobs over the typed ``ticks`` table: bars, features, counts and summaries.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs whose purpose is a table (features, training rows, sorted
bars) write it below the shared checkpoint folder and return what was
written, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import features as FE
from tickframe.operators import stats as S
from tickframe.operators.series import series_position
from tickframe.session import new_work_dir
from tickframe.sources.sinks import read_back, write_table
from tickframe.sources.tables import read_table


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticks")


def vwap_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-second volume-weighted bars per symbol."""
    return B.vwap_bars(_ticks(spark, folder))


def vwap_bars_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour volume-weighted bars per symbol."""
    return B.vwap_bars(_ticks(spark, folder), "1 hour")


def mean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean-price bars per symbol, date and second."""
    return B.mean_bars(_ticks(spark, folder))


def distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_symbols(_ticks(spark, folder))


def bar_counts_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks, one-second bars and complete feature rows per symbol, from
    one scan: per-second sums carry the row counts and form the bars."""
    sums = B.bar_sums_with_counts(_ticks(spark, folder))
    bars = sums.where(F.col("u") > 0).select(
        "symbol", "bar_ts", B.vwap_from_sums().alias("price"), "volume")
    ticks = sums.groupBy("symbol").agg(F.sum("n").alias("tick_count"))
    return S.bar_counts_from(ticks, bars, FE.bar_features(bars))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_counts(_ticks(spark, folder))


def top_symbols_by_volume(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return S.top_symbols_by_volume(_ticks(spark, folder), k)


def dedupe_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return S.dedupe_ticks(_ticks(spark, folder))


def drop_trade_flags(spark: SparkSession, folder: str) -> DataFrame:
    return S.drop_trade_flags(_ticks(spark, folder))


def filter_symbols(spark: SparkSession, folder: str, symbols=("ZQX", "AAAA")) -> DataFrame:
    return S.filter_symbols(_ticks(spark, folder), symbols)


def _write_features(spark: SparkSession, features: DataFrame, label: str) -> DataFrame:
    """Write a feature table partitioned by bar date and read it back.

    The sink clusters rows by date first, so each date gets a few large
    files instead of a small file from every task.
    """
    path = os.path.join(new_work_dir(spark, label), "features")
    dated = features.withColumn("bar_date", F.to_date("bar_ts"))
    write_table(dated, path, partition_by=["bar_date"])
    return read_back(spark, path, FE.FEATURE_COLUMNS, schema=dated.schema)


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship feature table: written, then returned as stored."""
    return _write_features(spark, FE.build_features(_ticks(spark, folder)), "features")


def build_features_daily_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship features with lags and labels restarted each trading day."""
    return FE.build_features(_ticks(spark, folder), reset_daily=True)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.lag_features(B.vwap_bars(_ticks(spark, folder)))


def lead_labels(spark: SparkSession, folder: str) -> DataFrame:
    return FE.lead_labels(B.vwap_bars(_ticks(spark, folder)))


def direction_labels(spark: SparkSession, folder: str) -> DataFrame:
    return FE.direction_labels(B.vwap_bars(_ticks(spark, folder)))


def mean_bar_lags(spark: SparkSession, folder: str) -> DataFrame:
    return FE.mean_bar_lags(_ticks(spark, folder))


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The model's training table, written and read back."""
    rows = FE.build_training_set(_ticks(spark, folder))
    path = os.path.join(new_work_dir(spark, "training"), "training")
    write_table(rows, path)
    return read_back(spark, path, FE.TRAINING_COLUMNS)


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    """Bars numbered by position within their symbol, written sorted by
    symbol then time (range partitioning splits a hot symbol over tasks).

    Numbering needs the bars twice, so they are kept on disk until written."""
    bars = B.vwap_bars(_ticks(spark, folder)).persist(StorageLevel.DISK_ONLY)
    numbered = series_position(bars, name="seq").select("symbol", "bar_ts", "seq", "price", "volume")
    path = os.path.join(new_work_dir(spark, "sorted-bars"), "bars")
    write_table(numbered.repartitionByRange("symbol", "bar_ts").sortWithinPartitions("symbol", "bar_ts"), path)
    bars.unpersist()
    return read_back(spark, path).orderBy("symbol", "bar_ts")


def head_rows(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return S.head_rows(_ticks(spark, folder), n)


def sql_symbol_series(spark: SparkSession, folder: str, symbol: str = "ZQX") -> DataFrame:
    """One symbol's bar series through SQL over registered views; the
    symbol is a bound parameter, never spliced into the text."""
    ticks = _ticks(spark, folder)
    ticks.createOrReplaceTempView("ticks")
    B.vwap_bars(spark.table("ticks")).createOrReplaceTempView("bars")
    return spark.sql("SELECT symbol, bar_ts, price, volume FROM bars WHERE symbol = :symbol ORDER BY bar_ts",
                     args={"symbol": symbol})


def scrub_text(spark: SparkSession, folder: str) -> DataFrame:
    return S.scrubbed_symbols(_ticks(spark, folder))


def approx_distinct_symbols_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_symbols_by_day(_ticks(spark, folder))


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_trade_size_quantiles(_ticks(spark, folder))


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return S.heavy_symbols(_ticks(spark, folder))


INCREMENTAL_CUTOFF = dt.datetime(2011, 6, 1)


def incremental_build_features(spark: SparkSession, folder: str,
                               cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Build the feature table from ticks before ``cutoff``, then append the
    rows of the days from ``cutoff`` on, their lags drawn from the stored
    bar history; returns the appended rows as stored."""
    from tickframe.plans.incremental import append_feature_days, initial_feature_tables
    ticks = _ticks(spark, folder)
    work = new_work_dir(spark, "incremental")
    initial_feature_tables(spark, ticks.where(F.col("ts") < F.lit(cutoff)), work)
    append_feature_days(spark, ticks.where(F.col("ts") >= F.lit(cutoff)), work, cutoff)
    batch = F.lit(cutoff.date())
    schema = FE.build_features(ticks).withColumn("batch_date", batch).schema
    stored = read_back(spark, os.path.join(work, "features"), schema=schema).where(F.col("batch_date") >= batch)
    return stored.where(F.col("bar_ts") >= F.lit(cutoff)).select(*FE.FEATURE_COLUMNS)


def suspect_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows unfit for bars (missing, zero, corrected or mis-scaled
    prices), each with its reason."""
    return S.suspect_prints(_ticks(spark, folder))


def clean_vwap_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-second VWAP bars over clean prints only: no missing, zero,
    corrected or mis-scaled prices."""
    return B.vwap_bars(S.clean_prints(_ticks(spark, folder)))
