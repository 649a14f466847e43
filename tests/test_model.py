"""Splits, fits and metrics: laws, hand cases and brute-force optima."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from tickframe.operators import model as M
from tickframe.plans import model_jobs
from tickframe.sources.tables import read_table


def penalized_optimum(x, y, penalty=M.PENALTY):
    """Newton's method on mean log loss + penalty * sum((w_j s_j)^2)."""
    s = x.std(axis=0, ddof=1)
    z = np.column_stack([np.ones(len(x)), x * 1.0])
    beta = np.zeros(z.shape[1])
    reg = np.r_[0.0, 2 * penalty * s ** 2]
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ beta))
        g = z.T @ (p - y) / len(y) + reg * beta
        h = (z * (p * (1 - p))[:, None]).T @ z / len(y) + np.diag(reg)
        beta -= np.linalg.solve(h, g)
    return beta


def planted(spark, n=4000, seed=3, symbols=("A", "B")):
    rnd = np.random.default_rng(seed)
    rows = []
    for sym_i, sym in enumerate(symbols):
        x = rnd.normal(size=(n, 5)) * np.array([1, 2, 0.5, 3, 1]) + 10
        w = np.array([1.5, -0.7, 0.4, 0.2, -1.0]) * (1 if sym_i % 2 == 0 else -1)
        y = (rnd.random(n) < 1 / (1 + np.exp(-((x - 10) @ w)))).astype(float)
        for i in range(n):
            rows.append((sym_i * n + i, sym, (pd.Timestamp("2011-03-01") + pd.Timedelta(seconds=i)).to_pydatetime(),
                         *map(float, x[i]), float(y[i])))
    cols = "row_id long, symbol string, bar_ts timestamp_ntz, " + \
        ", ".join(f"{c} double" for c in M.DEFAULT.features) + ", volume_dir_label double"
    return spark.createDataFrame(rows, cols), rows


def test_logistic_fit_matches_penalized_optimum(spark):
    df, rows = planted(spark, symbols=("A",))
    train = M.assemble_features(df)
    model = M.fit_logistic(train)
    x = np.array([r[3:8] for r in rows])
    y = np.array([r[8] for r in rows])
    beta = penalized_optimum(x, y)
    got = np.r_[model.intercept, model.coefficients.toArray()]
    assert np.allclose(got, beta, rtol=0.02, atol=1e-4)


def test_grouped_newton_matches_per_group_optimum(spark):
    df, rows = planted(spark, n=1500, symbols=("A", "B", "C"))
    params = M.fit_logistic_by_group(M.assemble_features(df), "symbol", 5).toPandas()
    for sym in ("A", "B", "C"):
        sel = [r for r in rows if r[1] == sym]
        x = np.array([r[3:8] for r in sel])
        y = np.array([r[8] for r in sel])
        beta = penalized_optimum(x, y)
        p = params[params["symbol"] == sym].iloc[0]
        s = np.array([p[f"s{j}"] for j in range(5)])
        m = np.array([p[f"m{j}"] for j in range(5)])
        b = np.array(p["beta"])
        raw_w = b[1:] / s
        raw_b = b[0] - (raw_w * m).sum()
        assert np.allclose(np.r_[raw_b, raw_w], beta, rtol=0.02, atol=1e-4), sym


def test_planted_signal_beats_majority(spark):
    df, _ = planted(spark)
    report = M.train_and_evaluate(spark, df.where("symbol = 'A'")).toPandas()
    acc = report["accuracy"].iloc[0]
    majority = max(report.loc[report["class"] == "0", "support"].iloc[0],
                   report.loc[report["class"] == "1", "support"].iloc[0]) / report["support"].iloc[2]
    assert acc > majority + 0.1


def test_classification_report_hand_case(spark):
    pairs = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    scored = spark.createDataFrame([(float(a), b) for a, b in pairs], "label double, prediction int")
    rep = {r["class"]: r for r in M.classification_report(scored).collect()}
    assert rep["0"]["precision"] == pytest.approx(0.8) and rep["0"]["recall"] == pytest.approx(2 / 3)
    assert rep["1"]["f1"] == pytest.approx(2 / 3) and rep["weighted"]["precision"] == pytest.approx(0.72)
    assert rep["weighted"]["f1"] == pytest.approx(0.703030, abs=1e-6) and rep["weighted"]["support"] == 10
    assert rep["0"]["accuracy"] == pytest.approx(0.7)
    assert M.accuracy(scored).first()["accuracy"] == pytest.approx(0.7)


def test_hash_split_is_reproducible_and_matches_md5(spark):
    rows = read_table(spark, data_dir("odd"), "model_rows")
    a = M.hash_split(rows).select("row_id", "symbol", "bar_ts", "bucket", "is_test").toPandas()
    b = M.hash_split(rows.repartition(7)).select("row_id", "symbol", "bar_ts", "bucket", "is_test").toPandas()
    assert_same_rows(a, b)
    for r in a.head(50).itertuples():
        key = f"{r.symbol}|{pd.Timestamp(r.bar_ts):%Y-%m-%d %H:%M:%S}|42".encode()
        assert r.bucket == int(hashlib.md5(key).hexdigest()[:8], 16) % 100
    assert 0.15 < a["is_test"].mean() < 0.25


def test_time_split_law(spark):
    rows = read_table(spark, data_dir("odd"), "model_rows")
    got = M.time_split(rows).toPandas()
    assert len(got) == rows.count()
    for _, g in got.groupby("symbol"):
        if g["is_test"].any() and (~g["is_test"]).any():
            assert g.loc[g["is_test"], "bar_ts"].min() >= g.loc[~g["is_test"], "bar_ts"].max()
        n = len(g)
        r = g["bar_ts"].apply(lambda t: (g["bar_ts"] < t).sum())
        assert ((r >= np.floor(0.8 * n)) == g["is_test"]).all()


def test_linear_fit_matches_least_squares(spark):
    folder = data_dir("sf0.001")
    rows = read_table(spark, folder, "model_rows")
    names = ("price_lag_1", "price_lag_2", "price_lag_3")
    model = M.fit_linear(rows, names, "price")
    pdf = duck(folder).sql("SELECT price, price_lag_1, price_lag_2, price_lag_3 FROM model_rows "
                           "WHERE NOT isnan(price_lag_1) AND NOT isnan(price_lag_2) AND NOT isnan(price_lag_3) "
                           "AND price_lag_1 IS NOT NULL AND price_lag_2 IS NOT NULL AND price_lag_3 IS NOT NULL").df()
    x = np.column_stack([np.ones(len(pdf)), pdf[list(names)].to_numpy()])
    beta = np.linalg.lstsq(x, pdf["price"].to_numpy(), rcond=None)[0]
    assert np.allclose(np.r_[model.intercept, model.coefficients.toArray()], beta, rtol=1e-4, atol=1e-6)


def test_gradient_descent_matches_plain_loop(spark):
    df, rows = planted(spark, n=300, symbols=("A",))
    w = M.fit_logistic_gd(M.assemble_features(df), iterations=5)
    x = np.array([r[3:8] for r in rows])
    y = np.array([r[8] for r in rows])
    ref = np.zeros(5)
    for t in range(1, 6):
        g = x.T @ (1 / (1 + np.exp(-x @ ref)) - y) / len(y)
        ref = ref * (1 - 0.01 / np.sqrt(t)) - g / np.sqrt(t)
    assert np.allclose(w, ref, rtol=1e-9, atol=1e-12)


def test_assembled_rows_are_complete(spark):
    rows = read_table(spark, data_dir("odd"), "model_rows")
    got = M.assemble_features(rows)
    assert got.where(F.exists("features", lambda v: F.isnan(v) | v.isNull())).count() == 0
    assert got.where(F.col("label").isNull()).count() == 0


def test_train_and_evaluate_matches_brute_force(spark):
    rows = read_table(spark, data_dir("sf0.01"), "model_rows")
    got = {r["class"]: r for r in M.train_and_evaluate(spark, rows).collect()}
    pdf = M.hash_split(M.assemble_features(rows)).toPandas()
    x = np.array(pdf["features"].tolist())
    y = pdf["label"].to_numpy()
    test = pdf["is_test"].to_numpy()
    beta = penalized_optimum(x[~test], y[~test])
    prob = 1 / (1 + np.exp(-(np.column_stack([np.ones(test.sum()), x[test]]) @ beta)))
    pred = (prob > 0.5).astype(int)
    lab = y[test].astype(int)
    acc = (pred == lab).mean()
    assert got["1"]["accuracy"] == pytest.approx(acc, rel=0.02)
    tp = ((pred == 1) & (lab == 1)).sum()
    assert got["1"]["precision"] == pytest.approx(tp / max((pred == 1).sum(), 1), rel=0.02)
    assert got["weighted"]["support"] == test.sum()


def test_feature_lists_are_compared_on_the_newest_month(spark, tmp_path):
    # Made-up rows: the price direction follows the price, the volume direction is always up.
    r = np.random.default_rng(4)
    rows = []
    for i in range(600):
        price, volume = r.normal(size=4), r.normal(size=4)
        at = dt.datetime(2011, 4 + i % 3, 1 + i % 28, 10)
        rows.append((i, "A", at, *map(float, price), *map(float, volume), float(volume[0]), float(volume[1]), int(price[3] + r.normal() > 0), 1))
    columns = "price price_lag_1 price_lag_2 price_lag_3 volume volume_lag_1 volume_lag_2 volume_lag_3 volume10k volume10k_lag_1".split()
    schema = "row_id long, symbol string, bar_ts timestamp_ntz, " + ", ".join(f"{c} double" for c in columns) + ", price_dir_label int, volume_dir_label int"
    table = spark.createDataFrame(rows, schema)
    got = {(x.label, x.features): x for x in model_jobs.compare_feature_lists(spark, table, str(tmp_path)).collect()}
    assert len(got) == 6 and all((x.train_rows, x.test_rows) == (400, 200) for x in got.values())
    price = {name: x for (label, name), x in got.items() if label == "price_dir_label"}
    # Only the first list lacks the column that tells the direction.
    assert price["default"].log_loss > 0.68 > 0.6 > price["price"].log_loss and price["price"].accuracy > 0.65
    assert [x.chosen for x in price.values()].count(True) == 1 and not price["default"].chosen
    assert all(x.log_loss is None and x.accuracy is None and not x.chosen for (label, _), x in got.items() if label != "price_dir_label")
    best = next(name for name, x in price.items() if x.chosen)
    saved = LogisticRegressionModel.load(f"{tmp_path}/models/price_dir_label")
    assert saved.numFeatures == len(M.FEATURE_LISTS[best])
