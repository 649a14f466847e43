"""Documents drawn so that the sample resembles a target text collection.

Words and word pairs are hashed into buckets.  A bucket gains weight by how
much more often the target uses it than the corpus does; a document's weight is
the mean gain of its features.  Noise from a seeded hash of the document's id
turns the best scores into a random draw in proportion to the weights
(Gumbel top-k).  The lowest score drawn is found by bisection with exact counts,
so no list of scores is ever sorted or gathered in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.graph import reliable
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

BUCKETS, MIN_WORDS, SHARE, SEED = 10_000, 20, 25, 7
# Makes A-Z lower-case and leaves digits, a-z and all beyond ASCII; the rest separates words.
WORD_BYTES = bytes(b if not chr(b).isascii() or chr(b).isalnum() else 32 for b in range(256)).lower()
# Thresholds counted in one pass: four halvings at once.
THRESHOLDS = 15


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and of every pair of
    neighbouring words joined by a space, repeats included."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    single = [zlib.crc32(word) for word in words]
    pairs = [zlib.crc32(b" " + word, before) for word, before in zip(words[1:], single)]
    return len(words), np.array(single + pairs, np.int64) % buckets


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all texts: one fixed-size array."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.text:
                total += np.bincount(feature_buckets(text, buckets)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Every bucket's gain: a thousand times the logarithm of its smoothed
    share in ``target`` over that in ``docs``, rounded down."""
    own, wanted = (bucket_counts(table, buckets).astype(float) for table in (docs, target))
    ratio = (wanted + 1) * (own.sum() + buckets) / ((own + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def nth_smallest(rows: DataFrame, column: str, n: int) -> int:
    """The ``n``-th smallest value of a whole-number column, by bisection: each
    pass counts the rows up to some thresholds and keeps the interval between two."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        steps = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)})
        counts = rows.agg(*(F.count_if(F.col(column) <= step) for step in steps)).first()
        enough = [step for step, count in zip(steps, counts) if count >= n]
        short = [step for step, count in zip(steps, counts) if count < n]
        low, high = (short[-1] + 1 if short else low), (enough[0] if enough else high)
    return low


def numbered(rows: DataFrame, *order) -> DataFrame:
    """Add ``rank``, each row's place in an order, from 1.  Tasks sort ranges of
    rows, and a place is that in its range plus the rows of all earlier ranges."""
    ranges = reliable(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    sizes = ranges.groupBy(task.alias("_task")).agg(F.count("*").alias("n"))  # one row a task
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return ranges.join(F.broadcast(before), task == F.col("_task")).select(
        *rows.columns, (F.col("_at").bitwiseAND((1 << 33) - 1) + F.col("_before") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``share`` percent of the documents towards the texts of ``target``.

    ``docs`` has ``doc_id``, a whole number, and ``text``; ``target`` has
    ``text``; other columns are ignored.  One row comes back for each input row:
    ``doc_id, n_features, weight, score, rank``.  The rank counts drawn
    documents from the best score on and is null for all others.  Documents of
    fewer than ``min_words`` words are never drawn, nor are null ids, which
    have no score.  Null and empty texts have no features and weight 0.
    Repeated rows each count.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(docs, target, buckets)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, found = feature_buckets(text, buckets)
            rows.append((n_words, len(found), int(gains[found].sum()) // max(1, len(found))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(chance)))
    weighed = docs.select("doc_id", weigh("text").alias("_")).select("doc_id", "_.*")
    scored = reliable(weighed.withColumn("score", F.col("weight") + noise))

    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    wanted = share * scored.where(able).count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    ranked = scored.where(able).select((-F.col("score")).alias("below"), "doc_id")
    last = nth_smallest(ranked, "below", wanted)
    tied = ranked.where(F.col("below") == last)
    last_id = nth_smallest(tied, "doc_id", wanted - ranked.where(F.col("below") < last).count())
    drawn = able & ((F.col("score") > -last) | ((F.col("score") == -last) & (F.col("doc_id") <= last_id)))
    # Rows that share score and id with the last one drawn may be too many.
    places = numbered(scored.where(drawn).select(*result), F.desc("score"), "doc_id", "n_features", "weight")
    return places.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionByName(
        scored.where(~F.coalesce(drawn, F.lit(False))).select(*result, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of a folder's documents, drawn towards its benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
