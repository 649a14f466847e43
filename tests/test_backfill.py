"""Redelivered days against features built from scratch."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, counted
from tickframe.operators.features import FEATURE_COLUMNS, build_features, complete_rows
from tickframe.plans.backfill import redeliver, write_tables

SCHEMA = ("symbol string, trade_date date, ts timestamp_ntz, price double, size long, g127 int, corr int, cond string, ex string")


def trades(symbol, day, seconds, price=10.0, size=100):
    """Made-up trades of one symbol and day."""
    start = dt.datetime(2011, 5, day, 10)
    return [(symbol, start.date(), start + dt.timedelta(seconds=s), price + s, size, 0, 0, "", "N") for s in seconds]


def files(work):
    root = f"{work}/features"
    return {day: sorted(os.listdir(f"{root}/{day}")) for day in os.listdir(root) if day.startswith("bar_date=")}


def test_features_come_from_the_written_bars(spark, tmp_path):
    rows = [row for day in (2, 3, 31) for row in trades("A", day, range(12))] + trades("B", 3, range(15))
    # Made-up odd rows: repeated, without price, size, symbol or time, and of no shares.
    rows += rows[:3] + trades(None, 3, range(14)) + trades("A", 4, [1], size=0) + trades("A", 4, [2], size=None)
    rows += [("A", dt.date(2011, 5, 5), dt.datetime(2011, 5, 5), None, 5, 0, 0, "", "N"), ("A", dt.date(2011, 5, 5), None, 1.0, 5, 0, 0, "", "N")]
    ticks, read = counted(spark, rows, SCHEMA)
    write_tables(ticks, str(tmp_path / "tables"))
    assert read.value == 2 * len(rows)  # once for the trades, once for the bars
    stored = spark.read.parquet(str(tmp_path / "tables/features")).select(*FEATURE_COLUMNS).toPandas()
    assert len(stored) and not stored.symbol.isna().any()
    assert_same_rows(stored, build_features(ticks).toPandas())


def test_delivered_trades_are_read_once(spark, tmp_path):
    work = str(tmp_path / "tables")
    write_tables(spark.createDataFrame(trades("A", 2, range(12)), SCHEMA), work)
    # Made-up odd rows: repeated, and without time, date or price.
    rows = trades("A", 3, range(3)) * 2 + [("A", None, None, 1.0, 1, 0, 0, "", "N"), ("A", dt.date(2011, 5, 3), None, 1.0, 1, 0, 0, "", "N")]
    rows += [("A", dt.date(2011, 5, 3), dt.datetime(2011, 5, 3, 11), None, 1, 0, 0, None, None)]
    delivered, read = counted(spark, rows, SCHEMA)
    assert {r.change for r in redeliver(spark, delivered, work).collect()} == {"added"}
    assert read.value == len(rows)
    assert spark.read.parquet(f"{work}/trades").count() == 12 + 7
    assert redeliver(spark, spark.createDataFrame([], SCHEMA), work).count() == 0


def test_no_trades_give_empty_tables(spark, tmp_path):
    work = str(tmp_path / "tables")
    write_tables(spark.createDataFrame([], SCHEMA), work)
    assert redeliver(spark, spark.createDataFrame(trades("A", 2, range(12)), SCHEMA), work).count() == 1


def test_corrections_reach_the_features(spark, tmp_path):
    work = str(tmp_path / "tables")
    now = {d: trades("A", d, range(25)) + (trades("B", d, [3]) if d % 2 else []) for d in range(2, 20)}
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    full = lambda: build_features(table([row for day in now.values() for row in day]))
    write_tables(table([row for day in now.values() for row in day]), work)

    def deliver(days, extra=()):
        before, old = files(work), full().toPandas()
        now.update(days)
        changes = redeliver(spark, table([row for day in days.values() for row in day] + list(extra)), work)
        stored = complete_rows(spark.read.parquet(f"{work}/features").select(*FEATURE_COLUMNS)).toPandas()
        assert_same_rows(stored, full().toPandas())
        # The old table with the reported changes made is the new one.
        found = changes.toPandas()
        keys = set(zip(found.symbol, found.bar_ts))
        kept = old[[key not in keys for key in zip(old.symbol, old.bar_ts)]]
        patched = spark.createDataFrame(kept, full().schema).unionByName(changes.where("change != 'removed'").select(*FEATURE_COLUMNS))
        assert_same_rows(patched.toPandas(), stored)
        after = files(work)
        return {int(day[-2:]) for day in after if after[day] != before.get(day)}, set(found.change)

    nameless = [("A", None, None, 1.0, 1, 0, 0, "", "N")]
    assert deliver({5: now[5]}, nameless) == (set(), set())  # the same again
    assert deliver({5: trades("A", 5, range(25), price=11.0) + trades("B", 5, [3])})[0] == {4, 5, 6}
    assert deliver({5: trades("A", 5, [1, 2])})[1] == {"changed", "removed"}  # B's day is gone
    assert deliver({20: trades("A", 20, range(3))}) == ({19, 20}, {"added"})
    assert deliver({9: trades("C", 9, [1])})[1] == {"removed"}  # no features left on that day
    assert table([row for day in now.values() for row in day]).where(F.col("symbol") == "C").count() == 1
