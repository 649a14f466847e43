"""Carrying redelivered trading days through the trades, bar and feature tables.

The three tables are partitioned by date.  A correction replaces the delivered
days' trades, compares the bars made from them with the stored ones, and
rebuilds the features of days that depend on a changed bar.  The bar table is
written last: until then a stopped run finds the same changes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.bars import vwap_bars
from tickframe.operators.conversion import converted_trades
from tickframe.operators.day_features import affected_dates, day_edges, features_of_days
from tickframe.operators.features import FEATURE_COLUMNS, build_features, complete_rows
from tickframe.operators.stats import TRADE_COLUMNS
from tickframe.plans.sas_jobs import report_bad_files
from tickframe.session import new_work_dir
from tickframe.sources import sas as S
from tickframe.sources.sinks import read_back, replace_partitions, write_table
from tickframe.sources.tables import read_table, spread_over_cores

KEY = ["symbol", "bar_ts"]
# Prices that differ by less than one part in a billion are equal.
PRICE_TOLERANCE = 1e-9


def differ(a: Column, b: Column, is_price: bool) -> Column:
    """Whether two values differ; NULL equals NULL only."""
    same = a.eqNullSafe(b)
    if is_price:
        same = same | F.coalesce(F.abs(a - b) <= PRICE_TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    return ~same


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has with other values, and those
    only ``old`` has, with their ``change``: added, changed or removed."""
    values = [c for c in new.columns if c not in KEY]
    both = old.withColumn("_old", F.lit(True)).alias("o").join(new.withColumn("_new", F.lit(True)).alias("n"), KEY, "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
    other = F.lit(False)
    for c in values:
        other = other | differ(F.col(f"o.{c}"), F.col(f"n.{c}"), c.startswith("price"))
    return both.select(*KEY, change.when(other, "changed").alias("change"), *(F.col(f"n.{c}").alias(c) for c in values)).where("change is not null")


def write_tables(ticks: DataFrame, work: str) -> None:
    """The three tables for the trades known so far; the features are built
    from the written bars."""
    dated = lambda rows: rows.withColumn("bar_date", F.to_date("bar_ts"))
    write_table(ticks.select(*TRADE_COLUMNS), f"{work}/trades", partition_by=["trade_date"])
    bars = dated(vwap_bars(ticks))
    write_table(bars, f"{work}/bars", partition_by=["bar_date"])
    stored = read_back(ticks.sparkSession, f"{work}/bars", schema=bars.schema).drop("bar_date")
    write_table(dated(build_features(ticks, bars=stored)), f"{work}/features", partition_by=["bar_date"])


def _features(spark: SparkSession, work: str, schema) -> DataFrame:
    return complete_rows(read_back(spark, f"{work}/features", schema=schema))


def redeliver(spark: SparkSession, trades: DataFrame, work: str) -> DataFrame:
    """Replace the dates of ``trades`` in the tables and return the feature
    rows that changed.  Trades without a date or time are ignored.  Days without
    a changed feature row are left untouched, and a repeat changes nothing."""
    trades = trades.where("trade_date is not null and ts is not null").select(*TRADE_COLUMNS)
    # Decoding the files is costly, and the trades are needed three times.
    decoded = new_work_dir(spark, "redelivered") + "/trades"
    write_table(trades, decoded)
    trades = read_back(spark, decoded, schema=trades.schema)
    all_trades = lambda: read_back(spark, f"{work}/trades", TRADE_COLUMNS, schema=trades.schema)
    delivered = [r.trade_date for r in trades.select("trade_date").distinct().collect()]
    # A trade's time may fall on another day than its date.
    moved = all_trades().where(F.col("trade_date").isin(delivered)).unionByName(trades).select(F.to_date("ts").alias("d")).distinct()
    dates = [r.d for r in moved.collect()]
    replace_partitions(trades, f"{work}/trades", ["trade_date"])

    new = vwap_bars(all_trades().where(F.to_date("ts").isin(dates))).withColumn("bar_date", F.to_date("bar_ts")).persist()
    stored = read_back(spark, f"{work}/bars", schema=new.schema)
    own = F.col("bar_date").isin(dates)
    bars = stored.where(~own).unionByName(new)
    changed = changed_rows(stored.where(own).drop("bar_date"), new.drop("bar_date")).groupBy("symbol", F.to_date("bar_ts").alias("bar_date")).agg(
        F.min("bar_ts").alias("first_ts"), F.max("bar_ts").alias("last_ts"))
    edges = day_edges(bars).persist()
    near = affected_dates(edges, changed)

    rows = complete_rows(features_of_days(bars.where(F.col("bar_date").isin(near)).drop("bar_date"), edges, near)).persist()
    before = _features(spark, work, rows.schema).where(F.col("bar_date").isin(near))
    report = new_work_dir(spark, "feature-changes") + "/changes"
    write_table(changed_rows(before.select(*FEATURE_COLUMNS), rows.select(*FEATURE_COLUMNS)), report)
    changes = read_back(spark, report)
    days = changes.select(F.to_date("bar_ts").alias("bar_date")).distinct()
    # An incomplete row for each day replaces its partition even if it has no features left.
    nothing = days.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != "bar_date"), "bar_date")
    replace_partitions(rows.join(days, "bar_date", "left_semi").select(*rows.columns).unionByName(nothing), f"{work}/features", ["bar_date"])
    replace_partitions(new, f"{work}/bars", ["bar_date"])
    for kept in (new, edges, rows):
        kept.unpersist()
    return changes


def backfill_redelivered_days(spark: SparkSession, folder: str) -> DataFrame:
    """Take in SAS files of past days delivered anew; returns the feature rows
    that the correction changed."""
    work = new_work_dir(spark, "backfill")
    write_tables(read_table(spark, folder, "ticks"), work)
    files = spread_over_cores(read_table(spark, folder, "sas_files"))
    report_bad_files(S.sas_file_catalog(files))
    changes = redeliver(spark, converted_trades(S.sas_scan(files)), work)
    return changes.select(*KEY, "change", *FEATURE_COLUMNS[2:])
