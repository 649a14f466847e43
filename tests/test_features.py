"""Bars, shifts and labels on hand-sized series, and the segmented shift
against a plain per-symbol shift on random sparse series."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickframe.operators.bars import mean_bars, vwap_bars
from tickframe.operators.features import (bar_features, build_features, direction_labels, lag_features,
                                          lead_labels, mean_bar_lags, training_rows)
from tickframe.operators.series import series_position, shift_series

TICK_SCHEMA = "symbol string, trade_date date, ts timestamp_ntz, price double, size bigint"
DAY = dt.date(2011, 3, 1)


def ticks_df(spark, rows, day=DAY):
    base = dt.datetime.combine(day, dt.time(9, 30))
    data = [(s, day, base + dt.timedelta(seconds=sec), float(p) if p is not None else None, z)
            for s, sec, p, z in rows]
    random.Random(7).shuffle(data)
    return spark.createDataFrame(data, TICK_SCHEMA).repartition(3)


# Made-up ticks for this test: (symbol, second, price, size).
HAND = [("X", 0, 10, 100), ("X", 0, 12, 300), ("X", 1, 11, 200), ("X", 5, 11, 500), ("X", 6, 13, 500),
        ("X", 9, 12, 100), ("Y", 0, 50, 10), ("Y", 2, 51, 0)]


def by_second(df, cols):
    pdf = df.toPandas()
    pdf["second"] = (pd.to_datetime(pdf["bar_ts"]) - pd.Timestamp(dt.datetime.combine(DAY, dt.time(9, 30)))) \
        .dt.total_seconds().astype(int)
    return {(r.symbol, r.second): tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in cols)
            for r in pdf.itertuples()}


def test_vwap_and_mean_bars(spark):
    t = ticks_df(spark, HAND)
    got = by_second(vwap_bars(t), ["price", "volume"])
    assert got == {("X", 0): (11.5, 400), ("X", 1): (11.0, 200), ("X", 5): (11.0, 500), ("X", 6): (13.0, 500),
                   ("X", 9): (12.0, 100), ("Y", 0): (50.0, 10), ("Y", 2): (None, 0)}
    means = by_second(mean_bars(t), ["avg_price", "tot_size"])
    assert means[("X", 0)] == (11.0, 400) and means[("Y", 2)] == (51.0, 0)


def test_lags_labels_and_directions(spark):
    bars = vwap_bars(ticks_df(spark, HAND))
    lags = by_second(lag_features(bars, n=2), ["price_lag_1", "price_lag_2"])
    assert lags[("X", 0)] == (None, None) and lags[("X", 1)] == (11.5, None)
    assert lags[("X", 5)] == (11.0, 11.5) and lags[("Y", 2)] == (50.0, None)
    labels = by_second(lead_labels(bars), ["price_label", "volume_label"])
    assert labels[("X", 0)] == (11.0, 200) and labels[("X", 9)] == (None, None) and labels[("Y", 0)] == (None, 0)
    dirs = by_second(direction_labels(bars), ["price_dir_label", "volume_dir_label"])
    assert dirs == {("X", 0): (0, 0), ("X", 1): (0, 1), ("X", 5): (1, 0), ("X", 6): (0, 0), ("X", 9): (None, None),
                    ("Y", 0): (None, 0), ("Y", 2): (None, None)}


def test_complete_feature_rows_with_two_lags(spark):
    got = by_second(bar_features(vwap_bars(ticks_df(spark, HAND)), n=2), ["price"])
    assert sorted(got) == [("X", 5), ("X", 6)]


def test_daily_reset_never_crosses_days(spark):
    day2 = DAY + dt.timedelta(days=1)
    both = ticks_df(spark, HAND).unionByName(ticks_df(spark, HAND, day2))
    across = build_features(both, n=2).count()
    daily = build_features(both, n=2, reset_daily=True)
    assert daily.count() == 4 and across > 4
    assert daily.where(F.col("symbol") == "Y").count() == 0


def random_series(n_symbols=4, days=12, seed=1):
    rnd = random.Random(seed)
    rows = []
    for s in range(n_symbols):
        for d in range(days):
            day = DAY + dt.timedelta(days=d)
            # some days empty, some with one bar, some busy
            n = rnd.choice([0, 0, 1, 2, 3, 5, 14, 30])
            secs = sorted(rnd.sample(range(86400), n))
            for sec in secs:
                rows.append((f"S{s}", dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=sec),
                             rnd.choice([None, round(rnd.uniform(1, 100), 4)]) if rnd.random() < 0.05
                             else round(rnd.uniform(1, 100), 4), rnd.randint(0, 1000)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_segmented_shift_equals_whole_series_shift(spark, seed):
    rows = random_series(seed=seed)
    df = spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, price double, volume bigint").repartition(4)
    lags = [("price", k, f"p{k}") for k in (1, 2, 5, 10)] + [("volume", 3, "v3")]
    leads = [("price", 1, "n1"), ("volume", 2, "nv2")]
    got = shift_series(df, lags=lags, leads=leads).toPandas().sort_values(["symbol", "bar_ts"])
    pdf = pd.DataFrame(rows, columns=["symbol", "bar_ts", "price", "volume"]).sort_values(["symbol", "bar_ts"])
    g = pdf.groupby("symbol")
    for src, k, out in lags:
        pdf[out] = g[src].shift(k)
    for src, k, out in leads:
        pdf[out] = g[src].shift(-k)
    got = got.reset_index(drop=True)
    exp = pdf.reset_index(drop=True)
    assert len(got) == len(exp)
    for c in ["p1", "p2", "p5", "p10", "v3", "n1", "nv2"]:
        a = pd.to_numeric(got[c], errors="coerce").astype(float)
        b = pd.to_numeric(exp[c], errors="coerce").astype(float)
        assert ((a == b) | (a.isna() & b.isna())).all(), c


def test_series_position_counts_across_days(spark):
    rows = random_series(seed=5)
    df = spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, price double, volume bigint")
    got = series_position(df).toPandas().sort_values(["symbol", "bar_ts"])
    exp = got.groupby("symbol").cumcount() + 1
    assert (got["seq"].values == exp.values).all()


def test_mean_bar_lags_keep_leading_rows(spark):
    got = mean_bar_lags(ticks_df(spark, HAND)).toPandas()
    assert len(got) == 7
    assert got["price_lag_1"].isna().sum() == 2


def test_training_rows_drop_first_three_and_last(spark):
    rows = [("X", i, 10 + (i % 3), 100 + i) for i in range(8)]
    got = training_rows(vwap_bars(ticks_df(spark, rows))).toPandas()
    assert len(got) == 8 - 4
    assert set(got["volume10k"]) == {(100 + i) / 10000 for i in range(3, 7)}


def test_suspect_prints_reasons(spark):
    # Made-up prints for this test: a clean series plus one print of each fault.
    rows = [("X", i, 10.0 + i / 100, 100) for i in range(20)]
    rows += [("X", 30, None, 100), ("X", 31, 0.0, 100), ("X", 32, 10.0, 0), ("X", 33, 1005.0, 100),
             ("X", 34, 0.9, 100), ("X", 35, 10.5, None)]
    data = [(s, DAY, dt.datetime.combine(DAY, dt.time(9, 30)) + dt.timedelta(seconds=sec), p, z, 0,
             1 if sec == 5 else 0, "", "N") for s, sec, p, z in rows]
    df = spark.createDataFrame(data, "symbol string, trade_date date, ts timestamp_ntz, price double, size bigint, "
                                     "g127 int, corr int, cond string, ex string")
    from tickframe.operators.stats import suspect_prints
    got = {(r["ts"].second, r["reason"]) for r in suspect_prints(df).collect()}
    assert got == {(5, "corrected"), (30, "missing"), (31, "zero"), (32, "zero"), (33, "scale"), (34, "scale"),
                   (35, "missing")}


def test_clean_bars_leave_out_flagged_prints(spark):
    # Made-up prints for this test: one bar holds a print 100 times too high.
    rows = [("X", i, 10.0, 100) for i in range(10)] + [("X", 3, 1000.0, 100)]
    data = [(s, DAY, dt.datetime.combine(DAY, dt.time(9, 30)) + dt.timedelta(seconds=sec), p, z, 0, 0, "", "N")
            for s, sec, p, z in rows]
    df = spark.createDataFrame(data, "symbol string, trade_date date, ts timestamp_ntz, price double, size bigint, "
                                     "g127 int, corr int, cond string, ex string")
    from tickframe.operators.stats import clean_prints
    bars = vwap_bars(clean_prints(df)).collect()
    assert len(bars) == 10 and {b["price"] for b in bars} == {10.0} and {b["volume"] for b in bars} == {100}


@pytest.mark.parametrize("by_day", [False, True])
def test_shifts_reach_over_months_and_sparse_days(spark, by_day):
    segment = F.to_date("bar_ts") if by_day else None
    start = dt.datetime(2011, 1, 1)
    rows = [(s, start + dt.timedelta(hours=step * i), float(i)) for s, step in (("RARE", 400), ("OFTEN", 7)) for i in range(150)]
    df = spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, price double").repartition(4)
    got = shift_series(df, lags=[("price", 1, "one"), ("price", 4, "four")], leads=[("price", 2, "next")], segment=segment).collect()
    past = lambda i: float(i) if 0 <= i < 150 else None
    assert len(got) == 300
    assert all((r.one, r.four, r.next) == (past(r.price - 1), past(r.price - 4), past(r.price + 2)) for r in got)
