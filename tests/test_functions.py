"""Scalar expressions on edge cases, evaluated in ANSI mode."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickframe.functions.text import clean_string, scrub_text, shortest_decimal, whole_number
from tickframe.functions.time import (epoch_seconds, floor_time, format_time_of_day, parse_time_of_day,
                                      sas_date, sas_datetime, sas_time, trade_timestamp)
from tickframe.functions.text import missing_to_null


def one_column(spark, values, expr, type_name):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_sas_dates_and_times(spark):
    assert one_column(spark, [0.0, 3653.0, 19018.0, -0.5, float("nan"), None], sas_date, "double") == [
        dt.date(1960, 1, 1), dt.date(1970, 1, 1), dt.date(2012, 1, 26), dt.date(1959, 12, 31), None, None]
    assert one_column(spark, [1643187748.5], sas_datetime, "double") == [dt.datetime(2012, 1, 26, 9, 2, 28, 500000)]
    assert one_column(spark, [90000.0, -1.0], sas_time, "double") == [3600.0, 86399.0]
    assert one_column(spark, [float("nan"), 1.5], missing_to_null, "double") == [None, 1.5]


def test_parse_time_of_day_forms(spark):
    texts = ["datetime.time(9, 2, 28)", "datetime.time(10, 20)", "09:30", "09:30:05", "junk", "24:00",
             "9:61", "datetime.time(9,2,28)", "datetime.time(9, 2, 28, 5)", ""]
    assert one_column(spark, texts, parse_time_of_day, "string") == [
        32548, 37200, 34200, 34205, None, None, None, 32548, None, None]


def test_timestamps_and_formatting(spark):
    df = spark.createDataFrame([(dt.date(2011, 1, 3), 34200)], "d date, s int")
    row = df.select(trade_timestamp("d", "s").alias("ts")).select("ts", epoch_seconds("ts").alias("e")).first()
    assert row["ts"] == dt.datetime(2011, 1, 3, 9, 30) and row["e"] == 1294047000
    assert one_column(spark, [32548, 34200, None], format_time_of_day, "int") == ["09:02:28", "09:30:00", None]
    ts = [dt.datetime(2011, 3, 1, 9, 59, 59, 900000)]
    assert one_column(spark, ts, lambda c: floor_time(c, 1), "timestamp_ntz") == [dt.datetime(2011, 3, 1, 9, 59, 59)]
    assert one_column(spark, ts, lambda c: floor_time(c, 3600), "timestamp_ntz") == [dt.datetime(2011, 3, 1, 9)]


def test_text_helpers(spark):
    assert one_column(spark, ["F T", "[A'B] C"], scrub_text, "string") == ["FT", "ABC"]
    assert one_column(spark, ["\x00 AB C\t\x00", ""], clean_string, "string") == ["AB C", ""]
    assert one_column(spark, ["100", "100.0", "100.5", "None", "", "-3"], whole_number, "string") == [
        100, 100, None, None, None, -3]
    assert one_column(spark, [43.53, 1e7, 0.0001, 2.0, 123456789012.5], shortest_decimal, "double") == [
        "43.53", "10000000.0", "0.0001", "2.0", "123456789012.5"]
