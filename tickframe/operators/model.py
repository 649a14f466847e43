"""Training tables to models and metrics, all distributed.

Single models use ``pyspark.ml``.  One model per symbol uses a grouped
Newton solver whose every step is one aggregation over the training rows
(map-side combined per symbol), so the largest symbol is never gathered
into one task.  The plain gradient-descent fit is that of ``pyspark.mllib``.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.series import series_position
from tickframe.session import checkpoint_root, ship_package


@dataclass(frozen=True)
class Preset:
    features: tuple[str, ...]
    label: str


DEFAULT = Preset(("price", "price_lag_1", "price_lag_2", "volume10k", "volume10k_lag_1"), "volume_dir_label")
PRICE_ONLY = Preset(("price", "price_lag_1", "price_lag_2", "price_lag_3"), "price_dir_label")
PRICE_AND_VOLUME = Preset(("price", "price_lag_1", "price_lag_2", "price_lag_3",
                           "volume", "volume_lag_1", "volume_lag_2", "volume_lag_3"), "volume_dir_label")

FEATURE_LISTS = {"default": DEFAULT.features, "price": PRICE_ONLY.features, "price_volume": PRICE_AND_VOLUME.features}
LABELS = ("price_dir_label", "volume_dir_label")

KEYS = ("row_id", "symbol", "bar_ts")
PENALTY = 0.005          # on the squared standardized coefficients
SEED = 42


def select_xy(df: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Keys, the preset's features unchanged and ``label`` as a double."""
    return df.select(*KEYS, *preset.features, F.col(preset.label).cast("double").alias("label"))


def _complete(cols) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in cols])


def assemble_features(df: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Complete rows as ``features`` (array of doubles, preset order) and
    ``label``."""
    cols = [*preset.features, preset.label]
    return df.where(_complete(cols)).select(
        *KEYS, F.array(*[F.col(c).cast("double") for c in preset.features]).alias("features"),
        F.col(preset.label).cast("double").alias("label"))


def split_key_text(seed: int = SEED) -> F.Column:
    return F.concat(F.col("symbol"), F.lit("|"), F.date_format("bar_ts", "yyyy-MM-dd HH:mm:ss"), F.lit(f"|{seed}"))


def hash_split(df: DataFrame, seed: int = SEED, test_percent: int = 20) -> DataFrame:
    """Add ``bucket`` (0-99 from the MD5 of symbol, time and seed) and
    ``is_test``; the same on any partitioning."""
    digest = F.conv(F.substring(F.md5(split_key_text(seed)), 1, 8), 16, 10).cast("bigint")
    bucket = (digest % 100).cast("int")
    return df.withColumn("bucket", bucket).withColumn("is_test", F.col("bucket") < test_percent)


def time_split(df: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Hold out each symbol's latest rows: ``is_test`` when the number of
    strictly earlier rows reaches ``floor((1 - f) * n)``.  Positions come from
    per-day windows plus per-day offsets, never a whole-symbol window."""
    ranked = series_position(df, order=("bar_ts",), name="_rank", method="rank")
    counts = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.lit(1.0 - test_fraction) * F.col("_n"))
    return (ranked.join(counts, "symbol")
                  .withColumn("is_test", (F.col("_rank") - 1) >= cut).drop("_rank", "_n"))


def fit_logistic(train: DataFrame, preset: Preset = DEFAULT, penalty: float = PENALTY,
                 max_iter: int = 200, tol: float = 1e-10):
    """Logistic regression minimizing mean log loss plus
    ``penalty * sum((w_j * s_j)^2)`` with a free intercept (``s_j`` the
    sample standard deviation of feature j).  That is ``pyspark.ml``'s L2
    penalty on standardized coefficients with ``regParam = 2 * penalty``.
    Without rows there is no model."""
    if train.isEmpty():
        return None
    data = train.select(array_to_vector("features").alias("features"), "label")
    lr = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=True,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    return lr.fit(data)


def coefficients(spark: SparkSession, model, names) -> DataFrame:
    """One row per term of a fitted model; no model has none."""
    rows = [] if model is None else [("intercept", float(model.intercept))] + \
           [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict(model, rows: DataFrame) -> DataFrame:
    """Probability of class 1 and the 0/1 class (1 above one half), both NULL
    without a model."""
    if model is None:
        return rows.select(*KEYS, "label", F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
    scored = model.transform(rows.withColumn("features", array_to_vector("features")))
    prob = vector_to_array("probability")[1]
    return scored.select(*KEYS, "label", prob.alias("probability"),
                         (prob > 0.5).cast("int").alias("prediction"))


def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Per class and weighted precision, recall, F1 and support.

    One aggregate of four confusion counts; any 0/0 is 0.
    """
    lab = F.col("label").cast("int")
    pred = F.col("prediction").cast("int")
    c = scored.agg(
        F.sum(((lab == 1) & (pred == 1)).cast("long")).alias("tp"),
        F.sum(((lab == 0) & (pred == 1)).cast("long")).alias("fp"),
        F.sum(((lab == 1) & (pred == 0)).cast("long")).alias("fn"),
        F.sum(((lab == 0) & (pred == 0)).cast("long")).alias("tn"))
    c = c.select(*[F.coalesce(F.col(x), F.lit(0)).alias(x) for x in ("tp", "fp", "fn", "tn")])

    def stats(hit, pred_n, support):
        p = _safe_div(hit.cast("double"), pred_n.cast("double"))
        r = _safe_div(hit.cast("double"), support.cast("double"))
        return p, r, _safe_div(2 * p * r, p + r)

    p1, r1, f1 = stats(F.col("tp"), F.col("tp") + F.col("fp"), F.col("tp") + F.col("fn"))
    p0, r0, f0 = stats(F.col("tn"), F.col("tn") + F.col("fn"), F.col("tn") + F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    total = s0 + s1

    def weighted(a, b):
        return _safe_div(a * s0 + b * s1, total.cast("double"))

    rows = F.array(
        F.struct(F.lit("0").alias("class"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit("1").alias("class"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit("weighted").alias("class"), weighted(p0, p1).alias("precision"),
                 weighted(r0, r1).alias("recall"), weighted(f0, f1).alias("f1"), total.alias("support")))
    acc = _safe_div((F.col("tp") + F.col("tn")).cast("double"), total.cast("double"))
    return c.select(F.inline(rows), acc.alias("accuracy")).select(
        "class", "precision", "recall", "f1", F.col("support").cast("bigint"), "accuracy")


def accuracy(scored: DataFrame) -> DataFrame:
    hit = (F.col("label").cast("int") == F.col("prediction").cast("int")).cast("long")
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("hits"))
    return agg.select("rows", _safe_div(F.coalesce("hits", F.lit(0)).cast("double"),
                                        F.col("rows").cast("double")).alias("accuracy"))


def log_loss(scored: DataFrame) -> DataFrame:
    """Mean of ``-ln`` of the probability given to the true label, and the
    share predicted correctly."""
    true = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    hit = (F.col("label") == F.col("prediction")).cast("double")
    return scored.agg(F.avg(-F.ln(F.greatest(true, F.lit(1e-300)))).alias("log_loss"), F.avg(hit).alias("accuracy"))


def rule_scores(assembled: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Stand-in predictions: 1 when scaled volume fell from the previous bar."""
    idx = {n: i for i, n in enumerate(preset.features)}
    pred = (F.col("features")[idx["volume10k"]] < F.col("features")[idx["volume10k_lag_1"]]).cast("int")
    return assembled.select(*KEYS, "label", pred.alias("prediction"))


def fit_linear(df: DataFrame, features, label: str):
    """Ordinary least squares by the normal equations (one distributed pass).
    Without complete rows there is no model."""
    data = df.where(_complete([*features, label])).select(
        array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias("features"),
        F.col(label).cast("double").alias("label"))
    if data.isEmpty():
        return None
    return LinearRegression(regParam=0.0, solver="normal", fitIntercept=True, standardization=False).fit(data)


def train_and_evaluate(spark: SparkSession, rows: DataFrame, preset: Preset = DEFAULT,
                       seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Assemble, split by hash, fit on the training side, score the held-out
    side and report metrics with accuracy on every row.  The fitted model is
    saved if a path is given.  Without training rows nothing can be fitted and the held-out rows count as unscored
    (every metric 0)."""
    assembled = hash_split(assemble_features(rows, preset), seed).persist()
    try:
        train = assembled.where(~F.col("is_test"))
        if train.limit(1).count() == 0:
            scored = assembled.where(F.lit(False)).select("label", F.lit(0).alias("prediction"))
        else:
            model = fit_logistic(train, preset)
            if model_path:
                model.save(model_path)
            scored = predict(model, assembled.where(F.col("is_test")))
        return spark.createDataFrame(classification_report(scored).collect(),
                                     "class string, precision double, recall double, f1 double, "
                                     "support bigint, accuracy double")
    finally:
        assembled.unpersist()


# Grouped Newton solver: one logistic model per group, each step one
# aggregation.  The per-group state is a small table (one row per group).

def _standardize(train: DataFrame, group: str, d: int) -> tuple[DataFrame, DataFrame]:
    feats = [F.col("features")[j] for j in range(d)]
    stats = train.groupBy(group).agg(
        *[F.avg(f).alias(f"m{j}") for j, f in enumerate(feats)],
        *[F.stddev_samp(f).alias(f"s{j}") for j, f in enumerate(feats)])
    z = train.join(stats, group).select(
        group, "label",
        F.array(*[F.when(F.col(f"s{j}") > 0, (feats[j] - F.col(f"m{j}")) / F.col(f"s{j}")).otherwise(0.0)
                  for j in range(d)]).alias("z"))
    return z, stats


def _newton_step(params: pd.DataFrame, d: int, penalty: float) -> pd.DataFrame:
    out = []
    for _, r in params.iterrows():
        n = r["n"]
        beta = np.asarray(r["beta"], dtype=float)
        if n == 0:
            out.append((r.iloc[0], beta.tolist(), 0.0))
            continue
        g = np.asarray(r["g"], dtype=float) / n
        h = np.asarray(r["h"], dtype=float).reshape(d + 1, d + 1) / n
        reg = np.full(d + 1, 2 * penalty)
        reg[0] = 0.0
        g = g + reg * beta
        h = h + np.diag(reg) + np.eye(d + 1) * 1e-12
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(h, g, rcond=None)[0]
        out.append((r.iloc[0], (beta - step).tolist(), float(np.max(np.abs(step)))))
    return pd.DataFrame(out, columns=[params.columns[0], "beta", "step"])


def fit_logistic_by_group(train: DataFrame, group: str, d: int, penalty: float = PENALTY,
                          iterations: int = 25, tolerance: float = 1e-10) -> DataFrame:
    """Per group: ``group, beta`` with beta[0] the intercept and beta[1:]
    the coefficients on standardized features, plus the standardization
    stats needed to score raw features (``m0..``, ``s0..``).  Stops when no
    group's step exceeds ``tolerance`` (Newton converges in a few steps)."""
    spark = train.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    z, stats = _standardize(train, group, d)
    z = z.persist()
    stats = stats.checkpoint()
    params = stats.select(group, F.array_repeat(F.lit(0.0), d + 1).alias("beta"))
    zs = [F.lit(1.0)] + [F.col("z")[j] for j in range(d)]
    for _ in range(iterations):
        eta = reduce(lambda a, b: a + b, [F.col("beta")[j] * zs[j] for j in range(d + 1)])
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        r = p - F.col("label")
        wgt = p * (F.lit(1.0) - p)
        agg = z.join(params, group).groupBy(group).agg(
            F.first("beta").alias("beta"), F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(r * zs[j]) for j in range(d + 1)]).alias("g"),
            F.array(*[F.sum(wgt * zs[j] * zs[k]) for j in range(d + 1) for k in range(d + 1)]).alias("h"))
        params = agg.mapInPandas(
            lambda batches: (_newton_step(batch, d, penalty) for batch in batches),
            f"{group} string, beta array<double>, step double").checkpoint()
        left = params.where(F.col("step") >= tolerance).count()
        if not left:
            break
    else:
        warnings.warn(f"{left} models did not converge in {iterations} steps", stacklevel=2)
    z.unpersist()
    return params.drop("step").join(stats, group)


def score_by_group(rows: DataFrame, params: DataFrame, group: str, d: int) -> DataFrame:
    """Probability and class for rows using their group's standardized model."""
    joined = rows.join(params, group)  # one row per group: broadcast by size at run time
    zs = [F.when(F.col(f"s{j}") > 0, (F.col("features")[j] - F.col(f"m{j}")) / F.col(f"s{j}")).otherwise(0.0)
          for j in range(d)]
    eta = F.col("beta")[0] + reduce(lambda a, b: a + b, [F.col("beta")[j + 1] * zs[j] for j in range(d)])
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return joined.select(*KEYS, "label", prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))


def per_symbol_accuracy(rows: DataFrame, preset: Preset = DEFAULT, seed: int = SEED) -> DataFrame:
    """One model per symbol: train and test row counts and held-out accuracy
    (NULL without test rows or when the training labels are all equal)."""
    assembled = hash_split(assemble_features(rows, preset), seed).persist()
    d = len(preset.features)
    train = assembled.where(~F.col("is_test"))
    sides = assembled.groupBy("symbol").agg(
        F.sum((~F.col("is_test")).cast("long")).alias("train_rows"),
        F.sum(F.col("is_test").cast("long")).alias("test_rows"))
    labels = train.groupBy("symbol").agg(F.countDistinct("label").alias("_labels"))
    fit_groups = labels.where(F.col("_labels") == 2).select("symbol")
    params = fit_logistic_by_group(train.join(fit_groups, "symbol", "left_semi"), "symbol", d)
    scored = score_by_group(assembled.where(F.col("is_test")), params, "symbol", d)
    acc = scored.groupBy("symbol").agg(
        F.avg((F.col("label").cast("int") == F.col("prediction")).cast("double")).alias("accuracy"))
    every = rows.select("symbol").distinct()
    result = every.join(sides, "symbol", "left").join(acc, "symbol", "left").select(
        "symbol", F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"), "accuracy")
    return result


def fit_logistic_gd(train: DataFrame, iterations: int = 100, step: float = 1.0, reg: float = 0.01) -> list[float]:
    """Coefficients of Spark's plain gradient descent on the log loss with a
    squared L2 penalty and no intercept; none without training rows."""
    points = train.select("label", "features").rdd.map(lambda r: LabeledPoint(r.label, r.features)).cache()
    try:
        if points.isEmpty():
            return []
        return LogisticRegressionWithSGD.train(points, iterations=iterations, step=step, regParam=reg).weights.toArray().tolist()
    finally:
        points.unpersist()


# Oracle statements for tests, over the training table registered as
# ``model_rows``.
_COMPLETE_DEFAULT_SQL = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in (*DEFAULT.features, DEFAULT.label))

SELECT_XY_SQL = """
SELECT row_id, symbol, bar_ts, price, price_lag_1, price_lag_2, volume10k, volume10k_lag_1,
       CAST(volume_dir_label AS DOUBLE) AS label
FROM model_rows
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT row_id, symbol, bar_ts, bucket, bucket < 20 AS is_test
FROM (SELECT *, CAST(CAST(('0x' || substr(md5(symbol || '|' || strftime(bar_ts, '%Y-%m-%d %H:%M:%S') || '|42'),
                                         1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
      FROM model_rows) t
"""

TRAIN_TEST_SPLIT_BY_TIME_SQL = """
SELECT row_id, symbol, bar_ts,
       rank() OVER (PARTITION BY symbol ORDER BY bar_ts) - 1 >= floor(0.8 * count(*) OVER (PARTITION BY symbol))
         AS is_test
FROM model_rows
"""

_RULE_SCORES_SQL = f"""
SELECT CAST(volume_dir_label AS INTEGER) AS label, CAST(volume10k < volume10k_lag_1 AS INTEGER) AS prediction
FROM model_rows WHERE {_COMPLETE_DEFAULT_SQL}
"""

ACCURACY_SQL = f"""
SELECT count(*) AS rows, coalesce(avg(CAST(label = prediction AS DOUBLE)), 0.0) AS accuracy
FROM ({_RULE_SCORES_SQL}) s
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
                  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
                  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
           FROM ({_RULE_SCORES_SQL}) s),
k AS (SELECT '0' AS class, tn AS hit, tn + fn AS predicted, tn + fp AS support FROM c
      UNION ALL SELECT '1', tp, tp + fp, tp + fn FROM c),
m AS (SELECT class, support,
             CASE WHEN predicted = 0 THEN 0.0 ELSE hit / predicted END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE hit / support END AS recall FROM k),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM m)
SELECT class, precision, recall, f1, support FROM f
UNION ALL
SELECT 'weighted',
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
       sum(support)
FROM f
"""
