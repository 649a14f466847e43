"""Model experiments over the labelled training table (``model_rows``) and
the end-to-end run from raw ticks."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import model as M
from tickframe.operators.archive import manifest_paths
from tickframe.operators.bars import vwap_bars
from tickframe.operators.conversion import CONVERTED_SCHEMA, converted_trades
from tickframe.operators.features import build_training_set, complete_rows, labelled_bars
from tickframe.plans.sas_jobs import report_bad_files
from tickframe.session import checkpoint_root, new_work_dir
from tickframe.sources import sas as S
from tickframe.sources.sinks import read_back, write_table
from tickframe.sources.tables import read_table, spread_over_cores


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_rows")


def select_xy(spark: SparkSession, folder: str) -> DataFrame:
    return M.select_xy(_rows(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return M.assemble_features(_rows(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return M.hash_split(_rows(spark, folder)).select("row_id", "symbol", "bar_ts", "bucket", "is_test")


def train_test_split_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return M.time_split(_rows(spark, folder)).select("row_id", "symbol", "bar_ts", "is_test")


def _train_side(rows: DataFrame, preset=M.DEFAULT) -> DataFrame:
    return M.hash_split(M.assemble_features(rows, preset)).where(~F.col("is_test"))


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    model = M.fit_logistic(_train_side(_rows(spark, folder)))
    return M.coefficients(spark, model, M.DEFAULT.features)


def predict(spark: SparkSession, folder: str) -> DataFrame:
    assembled = M.hash_split(M.assemble_features(_rows(spark, folder)))
    model = M.fit_logistic(assembled.where(~F.col("is_test")))
    return M.predict(model, assembled.where(F.col("is_test")))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    scored = M.rule_scores(M.assemble_features(_rows(spark, folder)))
    return M.classification_report(scored).drop("accuracy")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return M.accuracy(M.rule_scores(M.assemble_features(_rows(spark, folder))))


def train_linear(spark: SparkSession, folder: str) -> DataFrame:
    names = ("price_lag_1", "price_lag_2", "price_lag_3")
    model = M.fit_linear(_rows(spark, folder), names, "price")
    return M.coefficients(spark, model, names)


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return M.train_and_evaluate(spark, _rows(spark, folder), M.DEFAULT)


def train_and_evaluate_price(spark: SparkSession, folder: str) -> DataFrame:
    return M.train_and_evaluate(spark, _rows(spark, folder), M.PRICE_ONLY)


def train_and_evaluate_one_symbol(spark: SparkSession, folder: str, symbol: str = "ZQX") -> DataFrame:
    return M.train_and_evaluate(spark, _rows(spark, folder).where(F.col("symbol") == symbol), M.DEFAULT)


def train_and_evaluate_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return M.per_symbol_accuracy(_rows(spark, folder), M.DEFAULT)


def train_price_volume_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Price, volume and three lags of each predicting volume direction."""
    return M.train_and_evaluate(spark, _rows(spark, folder), M.PRICE_AND_VOLUME)


def train_logistic_sgd_parity(spark: SparkSession, folder: str) -> DataFrame:
    """The original fit: plain gradient descent (100 iterations, step 1,
    squared L2 of 0.01, no intercept) on the default preset's training
    side; returns the coefficients."""
    train = _train_side(_rows(spark, folder))
    weights = M.fit_logistic_gd(train)
    rows = [(n, float(w)) for n, w in zip(M.DEFAULT.features, weights)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def ticks_to_direction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks to a written training table, then the default experiment;
    the metrics report is written too and returned as stored."""
    return _direction_report(spark, read_table(spark, folder, "ticks"), new_work_dir(spark, "direction-report"))


def archive_to_direction_report(spark: SparkSession, folder: str) -> DataFrame:
    """From the archive to the report: convert every sound SAS file that the
    manifest names, write its trades, and run the default experiment on them."""
    work = new_work_dir(spark, "archive-report")
    named = manifest_paths(read_table(spark, folder, "manifest_lines")).select("path")
    files = spread_over_cores(read_table(spark, folder, "sas_files").join(named, "path", "left_semi"))
    report_bad_files(S.sas_file_catalog(files))
    write_table(converted_trades(S.sas_scan(files)), f"{work}/trades", partition_by=["trade_date"])
    trades = read_back(spark, f"{work}/trades", schema=CONVERTED_SCHEMA)
    return _direction_report(spark, trades, work)


def _direction_report(spark: SparkSession, ticks: DataFrame, work: str) -> DataFrame:
    training_path = os.path.join(work, "training")
    write_table(build_training_set(ticks).withColumn("row_id", F.monotonically_increasing_id()), training_path)
    report = M.train_and_evaluate(spark, read_back(spark, training_path), M.DEFAULT, model_path=os.path.join(work, "model"))
    report_path = os.path.join(work, "report")
    write_table(report.coalesce(1), report_path)
    return read_back(spark, report_path)


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows from ticks have no identifier of their own; their keys suffice."""
    return rows.withColumn("row_id", F.xxhash64("symbol", "bar_ts"))


def forecast_next_volume(spark: SparkSession, folder: str) -> DataFrame:
    """For every symbol's newest bar, the chance that the next bar's volume is
    higher, from a model fitted on all labelled bars, saved and loaded back."""
    work = new_work_dir(spark, "forecast")
    write_table(_numbered(labelled_bars(vwap_bars(read_table(spark, folder, "ticks")))), f"{work}/bars")
    bars = read_back(spark, f"{work}/bars")
    model = M.fit_logistic(M.assemble_features(complete_rows(bars)))
    if model:
        model.save(f"{work}/model")
        model = LogisticRegressionModel.load(f"{work}/model")
    newest = complete_rows(bars.where("volume_dir_label is null"), list(M.DEFAULT.features))
    inputs = newest.withColumn("features", F.array(*M.DEFAULT.features)).withColumn("label", F.lit(0.0))
    scored = M.predict(model, inputs).select("symbol", "probability")
    return newest.select("symbol", "bar_ts", "price", "volume").join(scored, "symbol")


def walk_forward_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the volume-direction model in each month, trained on the
    months before it.  The loop is over months; their rows stay in Spark."""
    path = f"{new_work_dir(spark, 'walk-forward')}/training"
    rows = _numbered(build_training_set(read_table(spark, folder, "ticks"))).withColumn("month", F.trunc("bar_ts", "month"))
    write_table(rows, path, partition_by=["month"])
    rows = read_back(spark, path, schema=rows.schema)
    months = [r.month for r in rows.select("month").distinct().orderBy("month").collect()]
    report = []
    for month in months[1:]:
        train, test = (M.assemble_features(rows.where(side)) for side in (F.col("month") < month, F.col("month") == month))
        sides = train.agg(F.count("*").alias("n"), F.countDistinct("label").alias("labels")).first()
        scored = test.withColumn("prediction", F.lit(None).cast("int"))
        if sides.labels > 1:
            scored = M.predict(M.fit_logistic(train), test)
        held = scored.agg(F.count("*"), F.avg("label"), F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
        report.append((month, sides.n, *held))
    return spark.createDataFrame(report, "month date, train_rows long, test_rows long, positive_share double, accuracy double")


def compare_feature_lists(spark: SparkSession, rows: DataFrame, work: str) -> DataFrame:
    """Try every feature list on each label, trained on all months but the
    newest and tested on that.  The list with the least log loss is chosen for
    its label, fitted anew on all rows, and saved under ``<work>/models``.
    Training rows of one label value only leave the measures empty; without any
    measure nothing is chosen."""
    newest = rows.agg(F.trunc(F.max("bar_ts"), "month")).first()[0]
    is_test = F.col("bar_ts") >= F.lit(newest).cast("timestamp_ntz")
    report = []
    for label in M.LABELS:
        tried = []
        for name, features in M.FEATURE_LISTS.items():
            assembled = M.assemble_features(rows, M.Preset(features, label)).persist()
            train, test = assembled.where(~is_test), assembled.where(is_test)
            sides = assembled.agg(F.count_if(~is_test).alias("train"), F.count_if(is_test).alias("test"),
                                  F.countDistinct(F.when(~is_test, F.col("label"))).alias("labels")).first()
            measures = M.log_loss(M.predict(M.fit_logistic(train), test)).first() if sides.labels > 1 else (None, None)
            tried.append((label, name, sides.train, sides.test, *measures))
            assembled.unpersist()
        measured = [row for row in tried if row[4] is not None]
        best = min(measured, key=lambda row: (row[4], row[1]))[1] if measured else None
        if best:
            preset = M.Preset(M.FEATURE_LISTS[best], label)
            M.fit_logistic(M.assemble_features(rows, preset)).write().overwrite().save(f"{work}/models/{label}")
        report += [(*row, row[1] == best) for row in tried]
    return spark.createDataFrame(report, "label string, features string, train_rows long, test_rows long, log_loss double, accuracy double, chosen boolean")


def choose_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the feature lists on the bars of a folder's ticks; the
    comparison is written and returned as stored."""
    work = new_work_dir(spark, "feature-lists")
    rows = _numbered(complete_rows(labelled_bars(vwap_bars(read_table(spark, folder, "ticks")), volume_lags=3)))
    write_table(rows, f"{work}/training")
    write_table(compare_feature_lists(spark, read_back(spark, f"{work}/training"), work).coalesce(1), f"{work}/comparison")
    return read_back(spark, f"{work}/comparison")
