"""Jobs without a SQL statement: upserts, approximate summaries and laws."""

from __future__ import annotations

import numpy as np
import pandas as pd

from conftest import assert_same_rows, counted, data_dir
from tickframe.functions.time import parse_time_of_day
from tickframe.operators.stats import TRADE_COLUMNS
from tickframe.plans import bar_jobs, csv_jobs
from tickframe.sources import tick_lines as TL
from tickframe.sources.tables import read_table


def test_replace_trade_days_replaces_whole_dates(spark):
    folder = data_dir("sf0.001")
    ticks = read_table(spark, folder, "ticks").select(*TRADE_COLUMNS).toPandas()
    batch = TL.good_trades(read_table(spark, folder, "tick_lines")).select(*TRADE_COLUMNS).toPandas()
    dates = set(batch["trade_date"])
    expected = pd.concat([ticks[~ticks["trade_date"].isin(dates)], batch], ignore_index=True)
    got = csv_jobs.replace_trade_days(spark, folder).toPandas()
    assert_same_rows(got, expected)


def test_approximate_summaries_within_bounds(spark):
    folder = data_dir("sf0.01")
    ticks = read_table(spark, folder, "ticks").toPandas()

    est = bar_jobs.approx_distinct_symbols_by_day(spark, folder).toPandas().set_index("trade_date")
    exact = ticks.groupby("trade_date")["symbol"].nunique()
    assert set(est.index) == set(exact.index)
    assert (abs(est.loc[exact.index, "symbols_estimate"] - exact) <= 0.05 * exact).all()

    q = bar_jobs.approx_trade_size_quantiles(spark, folder).toPandas().set_index("symbol")
    sizes = ticks.dropna(subset=["size"]).groupby("symbol")["size"]
    for sym, s in sizes:
        n = len(s)
        assert q.loc[sym, "n"] == n
        for col, qq in (("size_p50", 0.5), ("size_p90", 0.9), ("size_p99", 0.99)):
            v = q.loc[sym, col]
            assert (s < v).sum() <= qq * n + 0.01 * n and (s <= v).sum() >= qq * n - 0.01 * n

    heavy = bar_jobs.approx_heavy_symbols(spark, folder).toPandas().set_index("symbol")
    vol = ticks.groupby("symbol")["size"].sum()
    total = vol.sum()
    assert set(vol[vol >= 0.01 * total].index) <= set(heavy.index)
    assert not set(vol[vol < 0.005 * total].index) & set(heavy.index)
    assert (abs(heavy["volume_estimate"] - vol.loc[heavy.index]) <= 0.001 * total).all()


def test_formatted_times_parse_back(spark):
    got = csv_jobs.format_time_of_day(spark, data_dir("sf0.001"))
    back = got.select("seconds", parse_time_of_day("time_text").alias("again")).toPandas()
    same = (back["seconds"] == back["again"]) | (back["seconds"].isna() & back["again"].isna())
    assert same.all()


def test_head_rows_are_a_prefix_of_the_full_order(spark):
    got = bar_jobs.head_rows(spark, data_dir("sf0.001"), n=50).toPandas()
    assert list(got["rank"]) == list(range(1, 51))
    assert got["symbol"].is_monotonic_increasing


def test_top_symbols_rank_by_volume(spark):
    folder = data_dir("sf0.001")
    got = bar_jobs.top_symbols_by_volume(spark, folder).toPandas()
    ticks = read_table(spark, folder, "ticks").toPandas()
    vol = ticks.groupby("symbol")["size"].sum().astype(np.int64)
    order = sorted(vol.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert list(got["symbol"]) == [s for s, _ in order]


def test_incremental_appends_give_the_whole_feature_table(spark, tmp_path):
    """Two appends, each run twice, complete the table, held-back last rows
    included, and leave the files of earlier batches alone."""
    import datetime as dt
    from pyspark.sql import functions as F
    from tickframe.operators.features import FEATURE_COLUMNS, build_features
    from tickframe.plans.incremental import append_feature_days, initial_feature_tables
    ticks = read_table(spark, data_dir("sf0.001"), "ticks")
    cuts = [dt.datetime(2011, 5, 20), dt.datetime(2011, 6, 1)]
    initial_feature_tables(spark, ticks.where(F.col("ts") < F.lit(cuts[0])), str(tmp_path))
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "features").rglob("*.parquet")}
    for cut, end in zip(cuts, [cuts[1], dt.datetime(2012, 1, 1)]):
        for _ in range(2):
            append_feature_days(spark, ticks.where((F.col("ts") >= F.lit(cut)) & (F.col("ts") < F.lit(end))), str(tmp_path), cut)
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    stored = spark.read.parquet(str(tmp_path / "features")).select(*FEATURE_COLUMNS).toPandas()
    assert_same_rows(stored, build_features(ticks).toPandas())


def test_appended_features_are_read_from_their_own_batch(spark, capsys):
    from tickframe.operators.features import FEATURE_COLUMNS
    got = bar_jobs.incremental_build_features(spark, data_dir("sf0.001"))
    assert got.columns == FEATURE_COLUMNS
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "batch_date" in plan[plan.index("PartitionFilters: ["):].split("]")[0]


def test_trade_day_upsert_twice_gives_the_same_table(spark, tmp_path):
    from tickframe.sources.sinks import replace_partitions, write_table
    folder = data_dir("sf0.001")
    path = str(tmp_path / "trades")
    write_table(read_table(spark, folder, "ticks").select(*TRADE_COLUMNS), path, partition_by=["trade_date"])
    batch = TL.good_trades(read_table(spark, folder, "tick_lines")).select(*TRADE_COLUMNS)
    replace_partitions(batch, path, ["trade_date"])
    once = spark.read.parquet(path).select(*TRADE_COLUMNS).toPandas()
    replace_partitions(batch, path, ["trade_date"])
    assert_same_rows(spark.read.parquet(path).select(*TRADE_COLUMNS).toPandas(), once)


def test_a_new_partition_is_written_where_its_rows_are(spark, tmp_path):
    from pyspark.sql import functions as F
    from tickframe.sources.sinks import replace_partitions
    path = tmp_path / "batches"
    files = lambda day: list((path / f"day={day}").glob("*.parquet"))
    stored = lambda: {(r.x, r.day) for r in spark.read.parquet(str(path)).collect()}

    def write(values, day):
        rows = spark.createDataFrame([(v,) for v in values], "x int").repartition(3)
        replace_partitions(rows.withColumn("day", F.lit(day)), str(path), ["day"], only=day)

    write([*range(30), None], 1)
    assert len(files(1)) == 3  # one from each task, so no row was moved
    write([7, 8], 2)
    kept = files(2)
    write([5], 1)  # a repeat replaces the partition
    write([], 1)  # and has nothing to replace it with here
    assert stored() == {(5, 1), (7, 2), (8, 2)} and files(2) == kept
    write([], 3)
    assert len(stored()) == 3


def test_sorted_series_reads_its_ticks_once(spark, monkeypatch):
    import datetime as dt
    noon = dt.datetime(2011, 3, 1, 12)
    # Made-up ticks: two symbols over three days, a repeated one, one of no shares and one without a price.
    rows = [(s, noon + dt.timedelta(days=d, seconds=k), 5.0 + k, 10) for s in ("B", "A") for d in (2, 0, 1) for k in (3, 1)]
    rows += [rows[0], ("A", noon, 5.0, 0), ("A", noon + dt.timedelta(days=9), None, 10)]
    ticks, read = counted(spark, rows, "symbol string, ts timestamp_ntz, price double, size bigint")
    monkeypatch.setattr(bar_jobs, "_ticks", lambda spark, folder: ticks)
    got = [(r.symbol, r.seq) for r in bar_jobs.sort_series(spark, "").collect()]
    assert read.value == len(rows)
    assert got == [("A", k) for k in range(1, 8)] + [("B", k) for k in range(1, 7)]


def test_last_bars_come_from_the_last_days_only(spark):
    import datetime as dt
    from tickframe.operators.bars import vwap_bars
    from tickframe.plans.incremental import last_bars, ticks_of_last_days
    noon = dt.datetime(2011, 3, 1, 12)
    rows = [(s, noon + dt.timedelta(days=step * i, seconds=k), 5.0 + i, 10) for s, step in (("OFTEN", 1), ("RARE", 9)) for i in range(12) for k in range(2)]
    rows.append(("RARE", noon + dt.timedelta(days=500), None, 10))  # without a price, so no bar
    ticks = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, price double, size bigint")
    late = ticks_of_last_days(ticks, 3)
    assert late.where("price is not null").count() == 2 * 3 * 2
    assert_same_rows(last_bars(vwap_bars(late), 3).toPandas(), last_bars(vwap_bars(ticks), 3).toPandas())


def test_trades_are_shuffled_before_they_are_compared(spark, capsys):
    import datetime as dt
    from tickframe.operators.stats import dedupe_ticks
    day, noon = dt.date(2011, 3, 1), dt.datetime(2011, 3, 1, 12)
    rows = [("X", day, noon, price, 10, 0, 0, None, "N") for price in (5.0, 5.0, 0.0, -0.0, None, None, float("nan"), float("nan"))]
    schema = "symbol string, trade_date date, ts timestamp_ntz, price double, size bigint, g127 int, corr int, cond string, ex string"
    got = dedupe_ticks(spark.createDataFrame(rows, schema).repartition(4))
    assert got.count() == 4
    # Plans are printed from the last step down to the first.
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan[plan.index("REPARTITION_BY_COL"):]
