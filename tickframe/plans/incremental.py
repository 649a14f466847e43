"""Incremental feature building: append newly arrived days without
recomputing old rows.

The stored state is a feature table and a table of each symbol's last bars,
both partitioned by ``batch_date``, the day from which a batch's ticks start.
The last ``n + 1`` bars of a symbol give the next batch's rows their lags.
They also complete the symbol's last bar of the earlier batch, which has no
row yet because its label is the first bar of the new one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.bars import usable_ticks, vwap_bars
from tickframe.operators.features import FEATURE_COLUMNS, N_LAGS, bar_features
from tickframe.sources.sinks import read_back, replace_partitions


FIRST_BATCH = dt.date(1970, 1, 1)
BAR_COLUMNS = ("symbol", "bar_ts", "price", "volume")


def _write_batch(df: DataFrame, path: str, batch_date: dt.date) -> None:
    """Write one batch's partition; a repeat replaces it."""
    replace_partitions(df.withColumn("batch_date", F.lit(batch_date)), path, ["batch_date"], only=batch_date)


def last_bars(bars: DataFrame, n: int) -> DataFrame:
    """The last ``n`` bars of each symbol: those of each day first, then the
    last of them, so no task ever holds a whole series."""
    per_day = Window.partitionBy("symbol", F.to_date("bar_ts")).orderBy(F.desc("bar_ts"))
    per_symbol = Window.partitionBy("symbol").orderBy(F.desc("bar_ts"))
    tails = bars.select(*BAR_COLUMNS).withColumn("_r", F.row_number().over(per_day)).where(F.col("_r") <= n)
    return tails.withColumn("_r", F.row_number().over(per_symbol)).where(F.col("_r") <= n).drop("_r")


def ticks_of_last_days(ticks: DataFrame, n: int) -> DataFrame:
    """The ticks from which each symbol's last ``n`` bars are made, and few
    others: those of the last ``n`` days on which it has a bar."""
    newest = Window.partitionBy("symbol").orderBy(F.desc("day"))
    days = usable_ticks(ticks).select("symbol", F.to_date("ts").alias("day")).distinct()
    days = days.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n)
    since = days.groupBy(F.col("symbol").alias("_symbol")).agg(F.min("day").alias("_since"))
    late = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.to_date("ts") >= F.col("_since"))
    return ticks.join(F.broadcast(since), late, "left_semi")


def initial_feature_tables(spark: SparkSession, ticks: DataFrame, work: str, n: int = N_LAGS) -> None:
    """Write both tables for the ticks seen so far."""
    _write_batch(bar_features(vwap_bars(ticks), n).select(*FEATURE_COLUMNS), os.path.join(work, "features"), FIRST_BATCH)
    _write_batch(last_bars(vwap_bars(ticks_of_last_days(ticks, n + 1)), n + 1), os.path.join(work, "last_bars"), FIRST_BATCH)


def append_feature_days(spark: SparkSession, new_ticks: DataFrame, work: str,
                        cutoff: dt.datetime, n: int = N_LAGS) -> None:
    """Add the feature rows that ticks from ``cutoff`` (a midnight) on make
    possible.  Earlier batches are left untouched, and a rerun for the same
    cutoff replaces its own rows."""
    if cutoff != dt.datetime.combine(cutoff.date(), dt.time()):
        raise ValueError("cutoff must fall on a midnight, where a batch begins")
    path = os.path.join(work, "last_bars")
    new_ticks = new_ticks.where(F.col("ts") >= F.lit(cutoff))
    bars = vwap_bars(new_ticks)
    stored = read_back(spark, path, schema=bars.select(*BAR_COLUMNS, F.lit(cutoff.date()).alias("batch_date")).schema)
    tails = stored.where(F.col("batch_date") < F.lit(cutoff.date()))
    before = tails.where(F.col("batch_date") == F.lit(tails.agg(F.max("batch_date")).first()[0]))
    before = before.select(*BAR_COLUMNS)
    _write_batch(bar_features(bars.unionByName(before), n).select(*FEATURE_COLUMNS), os.path.join(work, "features"), cutoff.date())
    newest = vwap_bars(ticks_of_last_days(new_ticks, n + 1))
    _write_batch(last_bars(newest.unionByName(before), n + 1), path, cutoff.date())
