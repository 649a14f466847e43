"""Text quality without labels: heuristic labellers, their estimated accuracies,
and a hashed linear scorer trained on what they agree on.

1. Each labeller looks at a few figures of a text and votes good, bad or not
   at all.
2. Expectation-maximisation over the counts of vote patterns of all documents
   estimates how often each labeller is right for good and for bad texts, and
   with that the posterior of each pattern.
3. A logistic scorer over hashed character patterns learns the posteriors on
   a bounded sample, and then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.graph import reliable
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

# Documents the scorer is trained on; votes are counted over all documents.
TRAINING_ROWS = 4000
# Characters of a training text at most; scoring always reads whole texts.
TRAINING_CHARS = 10_000
FEATURES = 1 << 12
# Limits below are so wide that a labeller objects to this share of good texts
# at most.  Without that, a fault that only one labeller sees would pass as a
# habit of good texts.
FALSE_ALARMS = 0.0002

#: Name, good up to, bad from; between the two a labeller does not vote.
LABELLERS = (
    ("words ending in doubled symbols", 0.05, 0.25),
    ("capital letters", 0.3, 0.6),
    ("words ending in exclamation marks", 0.1, 0.3),
    ("words without a letter or digit", 0.1, 0.25),
    ("words equal to the one before", 0.1, 0.3),
    ("words seen before, in texts of over 50", 0.8, 0.95),
    ("words of over 60 bytes", 0.05, 0.3),
    ("symbols among characters", 0.25, 0.4),
)

# Kinds of bytes: white space, lower and upper case, digits, parts of other
# characters, and symbols hashed into eleven kinds.
SPACE, LOWER, UPPER, DIGIT, OTHER = range(5)
KINDS = np.array([
    SPACE if c <= 32 else OTHER if c > 127 else DIGIT if chr(c).isdigit() else LOWER if chr(c).islower()
    else UPPER if chr(c).isupper() else 5 + c % 11 for c in range(256)], np.uint8)


def _kinds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text and their kinds, with a space put on either side."""
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    return data, KINDS[data]


def _again(words: list[str]) -> float:
    return sum(map(str.__eq__, words, words[1:])) / max(1, len(words))


def votes(text: str) -> str:
    """One character a labeller: ``+`` good, ``-`` bad, ``0`` no vote."""
    words = text.split()
    if not words:
        return "0" * len(LABELLERS)
    data, kind = _kinds(text)
    n, gap, symbol = len(words), kind == SPACE, kind > OTHER
    last = symbol[1:-1] & gap[2:]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    sizes = np.flatnonzero(~gap[:-1] & gap[1:]) - starts
    symbols = np.add.reduceat(symbol[1:].view(np.uint8), starts, dtype=np.int64)
    letters = np.count_nonzero(kind == LOWER) + np.count_nonzero(capitals := kind == UPPER)
    figures = (
        np.count_nonzero(last & (data[1:-1] == data[:-2])) / n,
        np.count_nonzero(capitals) / max(20, letters),
        np.count_nonzero(last & (data[1:-1] == ord("!"))) / n,
        np.count_nonzero(symbols == sizes) / len(starts),
        _again(words),
        1 - len(set(words)) / n if n > 50 else 0,
        np.count_nonzero(sizes > 60) / n,
        np.count_nonzero(symbol) / max(20, len(kind) - np.count_nonzero(gap)),
    )
    return "".join("+" if x <= good else "-" if x >= bad else "0" for x, (_, good, bad) in zip(figures, LABELLERS))


def estimate(patterns: dict[str, int], steps: int = 200) -> dict[str, float]:
    """Posterior probability of a good text for each vote pattern.

    Labellers are taken as independent given the quality.  Each has, for good
    and for bad texts, a chance of each vote, estimated together with the
    share of good texts.  The start says that a text to which no labeller objects is good.
    """
    names = sorted(patterns)
    if not names:
        return {}
    n = np.array([patterns[x] for x in names], float)
    cast = np.array([[[c == v for v in "+0-"] for c in x] for x in names], float)
    good = np.array([0.1 if "-" in x else 0.9 for x in names])
    for _ in range(steps):
        before, weight = good, np.stack([good * n, (1 - good) * n])
        # One extra vote of each kind keeps rare votes possible.
        chance = np.einsum("qp,plv->qlv", weight, cast) + 1
        chance /= chance.sum(2, keepdims=True)
        chance[0, :, 2] = np.minimum(chance[0, :, 2], FALSE_ALARMS)
        prior = (weight.sum(1) + 1) / (n.sum() + 2)
        log = np.einsum("plv,qlv->qp", cast, np.log(chance)) + np.log(prior)[:, None]
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        if np.abs(good - before).max() < 1e-6:
            break
    return dict(zip(names, good.tolist()))


def features(text: str) -> np.ndarray:
    """Hashed features of a text, a vector of length one.

    Three kinds of bytes in a row make a feature; the last one tells how many
    words equal the word before.
    """
    kind = _kinds(text)[1].astype(np.int64)
    counts = np.bincount(kind[:-2] << 8 | kind[1:-1] << 4 | kind[2:], minlength=FEATURES)
    found = np.sqrt(counts / max(1, len(kind) - 2))
    found[-1] = np.sqrt(_again(text.split()))
    return found / np.sqrt(found @ found)


def train(texts: list[str], posteriors: list[float], rounds: int = 300) -> np.ndarray:
    """Weights of a logistic scorer, the last one its bias."""
    x = np.array([np.append(features(text), 1) for text in texts], np.float32).reshape(-1, FEATURES + 1)
    y, w = np.array(posteriors, np.float32), np.zeros(FEATURES + 1, np.float32)
    # Both kinds count alike, however rare one of them is.
    weight = np.where(y > 0.5, 0.5 / max(1, (y > 0.5).sum()), 0.5 / max(1, (y <= 0.5).sum())).astype(np.float32)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= 4 * (x.T @ ((p - y) * weight) + 1e-5 * w)
    return w


def with_quality(docs: DataFrame, name: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add the probability that each text is good, learned without labels.

    Takes any table with a column ``text`` and returns all its rows with a
    column ``name`` from 0 to 1.  Null and blank texts have quality 0.  Votes
    are counted over all documents.  The scorer learns from ``training_rows``
    texts at most, picked by a hash of the text: up to half of them such as
    the labellers hold to be good, the rest such as they hold to be bad.
    """
    spark = docs.sparkSession
    ship_package(spark)
    cast = F.pandas_udf(lambda s: s.map(votes), "string")
    known = reliable(docs.where("trim(text) != ''").select(
        F.xxhash64("text").alias("pick"), cast("text").alias("votes")))
    posterior = estimate({r.votes: r["count"] for r in known.groupBy("votes").count().collect()})
    good = [x for x, p in posterior.items() if p > 0.5]
    half = training_rows // 2
    picked = [known.where(side).distinct().orderBy("pick").limit(half)
              for side in (F.col("votes").isin(good), ~F.col("votes").isin(good))]
    sample = docs.select(F.xxhash64("text").alias("pick"), F.substring("text", 1, TRAINING_CHARS).alias("text")).join(
        F.broadcast(picked[0].union(picked[1])), "pick").dropDuplicates(["pick"]).orderBy("pick").collect()
    weights = spark.sparkContext.broadcast(train([r.text for r in sample], [posterior[r.votes] for r in sample]))

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        w = weights.value
        blank = lambda t: not t or not t.strip()
        return pd.Series([0.0 if blank(t) else 1 / (1 + np.exp(-(features(t) @ w[:-1] + w[-1]))) for t in texts], dtype=float)

    return docs.withColumn(name, quality("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of a folder."""
    return with_quality(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality")
