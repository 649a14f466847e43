"""Documents whose text statistics lie far from those of their peers.

Peers are the documents of one language and source.  Each document is a vector
of transformed statistics, and each group of peers gets a centre and a
covariance by the minimum covariance determinant: of several searches for the
three quarters of the group that lie closest together, the one whose
covariance has the least determinant counts.  Bad documents in the group
thus don't widen what is taken as normal.  A document is rejected for its
Mahalanobis distance from the centre.

All of it is DataFrame functions.  Groups of any size are handled by
aggregation, and only one row for each group of peers is ever broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.graph import reliable
from tickframe.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
# Transformed statistics, each with the spread that is never called unusual.
# Most texts have no symbols and no repeats at all, which would leave no
# variance to measure a distance by.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / n_words)", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.1),
}
CORE = 0.75
# Variance of normal data over that of its closest three quarters, in four dimensions.
CORE_TO_ALL = 1.485
STEPS = 3
# Squared distance that one in a million normal vectors of four numbers exceeds.
MAX_DISTANCE = 33.4
# Smaller groups of peers are joined with others of their language.
MIN_PEERS = 200
BROADCAST_GROUPS = 100_000


def text_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns and the counts of each ``text``: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` that hold a word and equal an
    earlier line, and ``n_repeat_words``, the words in runs of three that the
    text has twice or more.  Null texts have no words.

    Runs are compared by 64-bit hashes within one text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    split = docs.select(*columns, words.alias("_words"), lines.alias("_lines"), F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"))
    # Equal runs stand side by side once sorted.
    run = lambda word, i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), word).alias("run"), i.alias("at"))
    runs = F.sort_array(F.transform(F.slice("_words", 3, F.size("_words")), run))
    counted = split.select(
        *columns, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), runs.alias("_runs"))
    same = lambda x, i: F.coalesce(x["run"] == F.get("_runs", i)["run"], F.lit(False))
    repeated = F.filter("_runs", lambda x, i: same(x, i - 1) | same(x, i + 1))
    starts = counted.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    # A run covers three words, fewer if the next repeated run starts within it.
    covered = F.transform("_starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return starts.withColumn("n_repeat_words", total).drop("_runs", "_starts")


def squared_distance(features: list[str]) -> tuple[Column, Column]:
    """Squared Mahalanobis distance of ``features`` from the centre ``m_*``
    under the covariance ``c_*_*``, and the logarithm of its determinant.

    Cholesky's factor is written out entry by entry; solving with it gives one
    independent standardised number for each feature.
    """
    factor, solved, log_det = {}, [], F.lit(0.0)
    for i, a in enumerate(features):
        for j, b in enumerate(features[:i + 1]):
            rest = F.col(f"c_{b}_{a}") - sum((factor[i, k] * factor[j, k] for k in range(j)), F.lit(0.0))
            factor[i, j] = F.sqrt(rest) if i == j else rest / factor[j, j]
        gap = F.col(a) - F.col(f"m_{a}") - sum((factor[i, k] * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(gap / factor[i, i])
        log_det += 2 * F.ln(factor[i, i])
    return reduce(Column.__add__, (z * z for z in solved)), log_det


def _estimate(rows: DataFrame, features: dict[str, float], widen: float, *keys: str) -> DataFrame:
    """Centre and covariance of the features for each key."""
    names = list(features)
    found = [F.avg(a).alias(f"m_{a}") for a in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            least = features[a] ** 2 if a == b else 0.0
            found.append((widen * F.covar_pop(a, b) + least).alias(f"c_{a}_{b}"))
    return rows.groupBy(*keys).agg(*found)


def _beside(rows: DataFrame, side: DataFrame, *keys: str) -> DataFrame:
    """Join one row for each group of peers, broadcast if these are few enough."""
    return rows.join(F.broadcast(side) if side.count() <= BROADCAST_GROUPS else side, list(keys))


def peer_estimates(rows: DataFrame, features: dict[str, float], core: float = CORE, widen: float = CORE_TO_ALL) -> DataFrame:
    """Centre and covariance of every group of ``peers`` by the minimum
    covariance determinant.  ``features`` names the columns, each with its
    least spread, which is added to the covariance.

    One search starts from medians and the spread around them, another from
    the plain mean and covariance.  A step takes the rows closest to the
    present centre and estimates anew from them alone.
    """
    names = list(features)
    middle = reliable(rows.groupBy("peers").agg(*(F.percentile_approx(a, 0.5, 10_000).alias(f"m_{a}") for a in names)))
    around = _beside(rows, middle, "peers").groupBy("peers").agg(
        *(F.first(f"m_{a}").alias(f"m_{a}") for a in names),
        *(F.percentile_approx(F.abs(F.col(a) - F.col(f"m_{a}")), 0.5, 10_000).alias(f"s_{a}") for a in names))
    crosswise = [((F.pow(1.4826 * F.col(f"s_{a}"), 2) + features[a] ** 2) if a == b else F.lit(0.0)).alias(f"c_{a}_{b}")
                 for i, a in enumerate(names) for b in names[i:]]
    medians = around.select("peers", F.lit(0).alias("search"), *(f"m_{a}" for a in names), *crosswise)
    plain = _estimate(rows, features, 1.0, "peers").withColumn("search", F.lit(1))
    now = reliable(medians.unionByName(plain))
    distance, log_det = squared_distance(names)
    for _ in range(STEPS):
        apart = _beside(rows, now, "peers").select("peers", "search", *names, distance.alias("distance"))
        reach = reliable(apart.groupBy("peers", "search").agg(F.percentile_approx("distance", core, 10_000).alias("reach")))
        closest = _beside(apart, reach, "peers", "search").where("distance <= reach")
        now = reliable(_estimate(closest, features, widen, "peers", "search"))
    best = now.withColumn("_det", log_det).groupBy("peers").agg(F.min_by(F.struct(*now.drop("peers", "search").columns), F.struct("_det", "search")).alias("_best"))
    return best.select("peers", "_best.*")


def reject_outliers(docs: DataFrame, max_distance: float = MAX_DISTANCE, min_peers: int = MIN_PEERS) -> DataFrame:
    """Statistics of every document and whether it is kept.

    ``docs`` has ``doc_id, text, lang, source``; other columns are ignored.
    One row comes back for each input row, with the counts of
    :func:`text_statistics`, ``base_failed`` for texts that are too short or
    mostly repetition, ``distance`` (squared, null if not measured) and
    ``kept``.  Texts that fail the base rules are rejected and shape no
    estimate.  Null languages and sources are groups like any other.  Sources
    with fewer than ``min_peers`` usable documents share one group for each
    language; if that is as small, its documents are kept.
    """
    stats = text_statistics(docs, "doc_id", "lang", "source")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    vector = [F.when(~F.col("base_failed"), F.expr(rule)).alias(f"_{name}") for name, (rule, _) in FEATURES.items()]
    stats = reliable(stats.select("*", F.to_json(F.struct("lang", "source")).alias("_own"), F.to_json(F.struct("lang")).alias("_wide"), *vector))

    features = {f"_{name}": least for name, (_, least) in FEATURES.items()}
    usable = stats.where(~F.col("base_failed"))
    large = reliable(usable.groupBy("_own").count().where(F.col("count") >= min_peers).select("_own", F.col("_own").alias("_group")))
    side = F.broadcast(large) if large.count() <= BROADCAST_GROUPS else large
    grouped = stats.join(side, "_own", "left").withColumn("peers", F.coalesce("_group", "_wide"))
    rows = grouped.where(~F.col("base_failed")).select("peers", *features)
    enough = rows.groupBy("peers").count().where(F.col("count") >= min_peers).select("peers")
    estimates = reliable(peer_estimates(rows, features).join(enough, "peers", "left_semi"))
    side = F.broadcast(estimates) if estimates.count() <= BROADCAST_GROUPS else estimates
    judged = grouped.join(side, "peers", "left").withColumn("distance", squared_distance(list(features))[0])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))).alias("kept"))


def kept_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with its statistics and verdict."""
    return reject_outliers(read_table(spark, folder, "documents"))
