"""Jobs over raw trade-file lines (``tick_lines``) and text round trips."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.time import format_time_of_day as fmt_time
from tickframe.operators import features as FE
from tickframe.operators.stats import TRADE_COLUMNS
from tickframe.session import new_work_dir
from tickframe.sources import tick_lines as TL
from tickframe.sources.csv_io import export_trade_lines, read_training_csv, write_csv, write_trade_files
from tickframe.sources.csv_records import csv_records
from tickframe.sources.sinks import read_back, replace_partitions, write_table
from tickframe.sources.tables import read_table, spread_over_cores


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread_over_cores(read_table(spark, folder, "tick_lines"))


def trades_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return TL.trades_csv_scan(_lines(spark, folder))


def typed_trades(spark: SparkSession, folder: str) -> DataFrame:
    return TL.typed_trades(_lines(spark, folder))


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    return TL.drop_header_rows(_lines(spark, folder))


def parse_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return TL.time_of_day_fields(_lines(spark, folder))


def format_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    parsed = TL.time_of_day_fields(_lines(spark, folder))
    return parsed.select("file_name", "line_no", "seconds", fmt_time("seconds").alias("time_text"))


def validate_row_width(spark: SparkSession, folder: str) -> DataFrame:
    return TL.validate_row_width(_lines(spark, folder))


def quarantine_bad_tick_lines(spark: SparkSession, folder: str) -> DataFrame:
    return TL.quarantine_bad_tick_lines(_lines(spark, folder))


def ingest_lines(lines: DataFrame, trades_path: str, quarantine_path: str) -> None:
    """Write good trade rows and quarantined lines.

    Trades are partitioned by trade date and then source file; both tables
    replace only the partitions of the files in this batch, so re-ingesting
    the same files leaves both tables unchanged and other files untouched.
    """
    good, bad = TL.split_good_and_bad(lines)
    replace_partitions(good, trades_path, ["trade_date", "file_name"])
    replace_partitions(bad, quarantine_path, ["file_name"])


def csv_ticks_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the lines into a trades table plus a quarantine; returns the
    trades table as stored."""
    work = new_work_dir(spark, "csv-ingest")
    trades, quarantine = os.path.join(work, "trades"), os.path.join(work, "quarantine")
    lines = _lines(spark, folder)
    ingest_lines(lines, trades, quarantine)
    return read_back(spark, trades, TL.TRADE_LINE_COLUMNS, schema=TL.good_trades(lines).schema)


def csv_build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship features computed from the raw lines' good trades."""
    return FE.build_features(TL.good_trades(_lines(spark, folder)))


def csv_mean_bar_lags(spark: SparkSession, folder: str) -> DataFrame:
    return FE.mean_bar_lags(TL.good_trades(_lines(spark, folder)))


def replace_trade_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load ticks into a date-partitioned table, then upsert the re-parsed
    files, replacing whole trade dates."""
    path = os.path.join(new_work_dir(spark, "trades-upsert"), "trades")
    write_table(read_table(spark, folder, "ticks").select(*TRADE_COLUMNS), path, partition_by=["trade_date"])
    batch = TL.good_trades(_lines(spark, folder)).select(*TRADE_COLUMNS)
    replace_partitions(batch, path, ["trade_date"])
    return read_back(spark, path, TRADE_COLUMNS, schema=batch.schema)


def export_trades_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write ticks as one converter-layout text file per trade date and
    return the data lines as written."""
    out = os.path.join(new_work_dir(spark, "export"), "csv")
    lines = export_trade_lines(read_table(spark, folder, "ticks"))
    write_trade_files(lines, out)
    name = F.regexp_extract("path", "/file_name=([^/]+)/", 1)
    stored = csv_records(spark, out).select(name.alias("file_name"), F.col("record").alias("line"))
    return stored.where(F.col("line") != ",".join(TL.HEADER))


def training_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of the training file through comma-separated text."""
    path = os.path.join(new_work_dir(spark, "training-csv"), "model_rows")
    write_csv(read_table(spark, folder, "model_rows"), path)
    return read_training_csv(spark, path)
