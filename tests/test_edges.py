"""Values at the edges of what files and ticks may hold, made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickframe.functions.text import shortest_decimal
from tickframe.operators.archive import parse_file_path
from tickframe.operators.bars import vwap_bars
from tickframe.plans import archive_jobs, model_jobs
from tickframe.plans.archive_jobs import write_manifest
from tickframe.sources import tick_lines as TL
from tickframe.sources.csv_io import csv_scan, write_csv
from tickframe.sources.tables import read_table


def test_bars_keep_all_digits_of_fine_and_infinite_prices(spark):
    at = dt.datetime(2011, 5, 2, 9, 30)
    rows = [("A", at, 0.00004, 100), ("A", at, 0.00008, 300), ("B", at, float("inf"), 1), ("C", at, 2e12, 5), ("D", at, 1.000001, 1)]
    bars = {r.symbol: r.price for r in vwap_bars(spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, price double, size long")).collect()}
    assert bars["A"] == pytest.approx(0.00007, rel=1e-12) and bars["B"] == float("inf")
    assert bars["C"] == 2e12 and bars["D"] == pytest.approx(1.000001, rel=1e-15)


@pytest.mark.parametrize("field,value", [(1, "99999999999"), (1, "Infinity"), (1, "2000000000"), (3, "1.5d"), (3, "NaN"), (3, "None"), (4, ""), (4, "1.5")])
def test_unreadable_fields_are_null_and_quarantined(spark, field, value):
    fields = ["ABCD", "18749.0", "09:30:05", "44.5", "100.0", "0", "0", "", "None"]
    fields[field] = value
    line = spark.createDataFrame([("f.csv", 1, ",".join(fields))], "file_name string, line_no long, line string")
    row = TL.trades_csv_scan(line).first()
    assert row[{1: "trade_date", 3: "price", 4: "size"}[field]] is None
    assert (row.cond, row.ex) == ("", "None")
    assert TL.quarantine_bad_tick_lines(line).first().reason == "value"


def test_decimals_read_back_to_the_same_double(spark):
    numbers = [0.0000123456789012345, 1e-5, -2.5e-7, 1e7, 12345678.25, 1.2345e20, 1e22, 0.5, 100.0, -3e9]
    got = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", shortest_decimal("x").alias("text")).collect()
    for r in got:
        assert float(r.text) == r.x and "E" not in r.text and "." in r.text
    assert [r.text for r in got[:2]] == ["0.0000123456789012345", "0.00001"]


def test_quoted_text_survives_a_round_trip(spark, tmp_path):
    texts = ['a"b,c', "plain", " spaces "]
    write_csv(spark.createDataFrame([(t, 1) for t in texts], "a string, b int"), str(tmp_path / "csv"))
    assert sorted(r.a for r in csv_scan(spark, str(tmp_path / "csv"), "a string, b int").collect()) == sorted(texts)


def test_manifest_is_sorted_and_shallow_paths_have_no_year(spark, tmp_path):
    paths = [f"/arch/taq.2011/m/sasdata/ct_{n:08d}.sas7bdat" for n in range(300)] + ["/ct_20110502.sas7bdat"]
    table = spark.createDataFrame([(p,) for p in paths[::-1]], "path string")
    write_manifest(table, str(tmp_path / "manifest"))
    parts = [p for p in (tmp_path / "manifest").iterdir() if p.name.startswith("part-")]
    assert [line for p in parts for line in p.read_text().split("\n")[:-1]] == sorted(paths)
    assert parse_file_path(table).where("path = '/ct_20110502.sas7bdat'").first().year is None


def test_lines_of_files_read_in_pieces_are_numbered_exactly(spark, tmp_path):
    lines = [f"line {n} " + "x" * (n % 37) for n in range(3000)]
    lines[5] = lines[2999] = ""
    (tmp_path / "a b.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "crlf.csv").write_bytes(b"one\r\ntwo\r\n\r\nthree")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        scan = TL.read_text_lines(spark, str(tmp_path))
        got = {(r.file_name, r.line_no): r.line for r in scan.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("a b.csv", n + 1): line for n, line in enumerate(lines)}
    assert got == want | {("crlf.csv", n + 1): line for n, line in enumerate(["one", "two", "", "three"])}


def test_conversion_status_counts_each_file_once(spark):
    got = archive_jobs.archive_conversion_status(spark, data_dir("sf0.001")).collect()
    files = archive_jobs.filter_trade_files(spark, data_dir("sf0.001"))
    assert sum(r["files"] for r in got) == files.count()
    assert all(r.converted_files <= r["files"] and r.bytes_left <= r.bytes for r in got)


def test_forecast_scores_each_newest_complete_bar(spark):
    folder = data_dir("sf0.001")
    got = model_jobs.forecast_next_volume(spark, folder).toPandas()
    bars = vwap_bars(read_table(spark, folder, "ticks"))
    newest = {r.symbol: r.t for r in bars.groupBy("symbol").agg(F.max("bar_ts").alias("t"), F.count("*").alias("n")).where("n > 3").collect()}
    assert got.probability.between(0, 1).all() and got.symbol.is_unique
    assert all(newest.get(s, t) == t for s, t in zip(got.symbol, got.bar_ts))


def test_walk_forward_trains_on_earlier_months_only(spark):
    got = model_jobs.walk_forward_report(spark, data_dir("sf0.001")).orderBy("month").collect()
    assert all(b.train_rows == a.train_rows + a.test_rows for a, b in zip(got, got[1:])) and len(got) == 3
