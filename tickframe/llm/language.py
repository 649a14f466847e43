"""Language of words and texts by a linear-chain conditional random field.

A word is scored for each language by its beginning, its end and all its
character sequences, and by whether it is a common word of a language.  Learned
transitions tie neighbouring words together, so a word that two languages share
goes with its neighbours, while a text may still switch language.  Marginals
come from the forward-backward algorithm.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.session import ship_package
from tickframe.sources.tables import read_table

# Texts of each language that the model is fitted on, and characters of each.
TRAINING_TEXTS, TRAINING_CHARS = 300, 4000
LEXICON_WORDS = 300
# All texts are cut into stretches of so many words, which are labelled side by side.
STRETCH = 128
KNOWN_WORDS = 400_000
UNKNOWN = "und"

_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def words_of(text: str | None) -> list[str]:
    """Lower-case words; ASCII characters other than letters separate them."""
    return (text or "").lower().encode().translate(_LETTERS).decode().split()


def _has_letter(words: list[str]) -> bool:
    return any(c.isalpha() for w in words for c in w)


def clues(word: str) -> list[str]:
    """Character sequences of up to three, with the word's ends marked, longer
    affixes, and the word itself for the lexicon."""
    w = f"<{word}>"
    n = len(w)
    return [*w[1:-1], *(w[i:i + 2] for i in range(n - 1)), *(w[i:i + 3] for i in range(n - 2)), w[:5], w[-5:], w + "="]


@dataclass
class Model:
    languages: list[str]
    rows: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    @cached_property
    def labeller(self) -> Labeller:
        """One per worker process, so later tasks know earlier words."""
        return Labeller(self)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each word for each language."""
        get = self.rows.get
        found = [[r for c in clues(w) if (r := get(c)) is not None] or [0] for w in words]
        starts = np.cumsum([0, *map(len, found[:-1])])
        flat = np.fromiter((r for x in found for r in x), np.int64)
        return np.add.reduceat(self.weights[flat], starts) if words else np.zeros((0, len(self.languages)))


def marginals(scores: np.ndarray, there: np.ndarray, moves: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each language for each word of many sequences, and expected
    counts of each move if asked for.  ``scores`` is (sequence, place,
    language); ``there`` marks places that have a word."""
    local, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(moves)
    forward, back = np.empty_like(local), np.ones_like(local)
    n = scores.shape[1]
    forward[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, n):
        x = forward[:, t - 1] @ step * local[:, t]
        forward[:, t] = x / x.sum(1, keepdims=True)
    for t in range(n - 2, -1, -1):
        x = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(there[:, t + 1, None], x / x.sum(1, keepdims=True), 1)
    both = forward * back
    pairs = np.zeros_like(step)
    for t in range(n - 1 if count_moves else 0):
        x = forward[:, t, :, None] * step * (local[:, t + 1] * back[:, t + 1])[:, None]
        pairs += (x / x.sum((1, 2), keepdims=True) * there[:, t + 1, None, None]).sum(0)
    return both / both.sum(2, keepdims=True), pairs


def fit(texts: list[tuple[str, str]], sequences: int = 600, length: int = 64, rounds: int = 40) -> Model:
    """Fit to (language, text) pairs.

    Labelled texts are in one language each, so training sequences are made of
    runs of words from texts of different languages, to learn from switches.
    """
    by_language = defaultdict(list)
    for language, text in texts:
        if len(words := words_of(text)) > 3:
            by_language[language].append(words)
    languages, random = sorted(by_language), np.random.default_rng(0)
    if not languages:
        return Model([], {}, np.zeros((1, 0)), np.zeros((0, 0)))
    seen, gold = [], np.zeros((sequences, length), int)
    for s in range(sequences):
        line: list[str] = []
        while len(line) < length:
            k = int(random.integers(len(languages)))
            words = by_language[languages[k]][random.integers(len(by_language[languages[k]]))]
            at, n = random.integers(len(words)), int(random.integers(5, 60))
            gold[s, len(line):len(line) + n] = k
            line += words[at:at + n]
            gold[s, len(line):] = 0
        seen.append(line[:length])
    lexicon = {w for texts in by_language.values() for w, _ in Counter(w for t in texts for w in t).most_common(LEXICON_WORDS)}
    words = sorted({w for line in seen for w in line})
    number = {w: i for i, w in enumerate(words)}
    counts = Counter(c for w in words for c in clues(w) if c[-1] != "=" or w in lexicon)
    rows = {c: i + 1 for i, c in enumerate(c for c, n in counts.items() if n > 1 or c[-1] == "=")}
    model = Model(languages, rows, np.zeros((len(rows) + 1, len(languages))), np.zeros((len(languages),) * 2))

    at = np.array([[number[w] for w in line] for line in seen])
    found = [[rows[c] for c in clues(w) if c in rows] for w in words]
    clue, owner = np.array([r for x in found for r in x]), np.repeat(np.arange(len(words)), list(map(len, found)))
    there, wanted = np.ones(at.shape, bool), np.eye(len(languages))[gold]
    moved = np.einsum("sta,stb->ab", wanted[:, :-1], wanted[:, 1:])
    sizes = [np.full(x.shape, 1e-8) for x in (model.weights, model.moves)]
    for _ in range(rounds):
        chance, pairs = marginals(model.word_scores(words)[at], there, model.moves, count_moves=True)
        error = (wanted - chance).reshape(-1, len(languages))
        by_word = np.stack([np.bincount(at.ravel(), e, len(words)) for e in error.T], 1)
        slope = np.stack([np.bincount(clue, e, len(rows) + 1) for e in by_word[owner].T], 1)
        for value, change, size in zip((model.weights, model.moves), (slope - 0.1 * model.weights, moved - pairs), sizes):
            size += change ** 2
            value += 0.3 * change / np.sqrt(size)
    return model


class Labeller:
    """Labels texts; scores of words are kept between texts."""

    def __init__(self, model: Model):
        self.model, self.known, self.scores = model, {}, np.zeros((0, len(model.languages)), np.float32)

    def label(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        """For each text the chances of its words, or None without a letter."""
        split = [words if _has_letter(words := words_of(text)) else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        new = list({w for words in split for w in words if w not in self.known})
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.concatenate([self.scores, self.model.word_scores(new).astype(np.float32)])
        sizes = np.array([len(words) for words in split])
        rows = -(-sizes // STRETCH)
        first = np.cumsum(rows) - rows
        at = np.full(rows.sum() * STRETCH, -1)
        for words, row in zip(split, first):
            at[row * STRETCH:row * STRETCH + len(words)] = list(map(self.known.__getitem__, words))
        at = at.reshape(-1, STRETCH)
        if len(at):
            scores = np.where((at >= 0)[:, :, None], self.scores[at], 0)
            chance = marginals(scores, at >= 0, self.model.moves.astype(np.float32))[0].reshape(-1, len(self.model.languages))
        for row, n in zip(first, sizes):
            yield chance[row * STRETCH:row * STRETCH + n] if n else None


def training_texts(docs: DataFrame) -> list[tuple[str, str]]:
    """A bounded sample of labelled texts, the same number for every language."""
    known = docs.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAINING_TEXTS)
    sample = known.select("doc_id", "lang", F.substring("text", 1, TRAINING_CHARS).alias("text")).join(
        F.broadcast(picked.select("doc_id").distinct()), "doc_id")
    return [(r.lang, r.text) for r in sample.dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Language of every text: ``doc_id, lang_pred, score, spans``.

    Takes ``doc_id, text``; other columns are ignored, and one row comes back
    for each input row.  ``score`` is the language's mean chance over all
    words; ``spans`` lists stretches of words in one language as ``lang,
    first_word, n_words``.  Texts that are null or have no letter are ``und``
    with score 0 and no spans, and so is every text if the model knows no
    language.  Of languages with equal scores the first in order is given.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller, names = shared.value.labeller, shared.value.languages
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, out = batch.iloc[at:at + 500], []
                for chance in labeller.label(list(part.text)) if names else [None] * len(part):
                    if chance is None:
                        out.append((UNKNOWN, 0.0, []))
                        continue
                    mean, best = chance.mean(0), chance.argmax(1)
                    edges = np.flatnonzero(np.diff(best, prepend=-1))
                    spans = [{"lang": names[best[i]], "first_word": i, "n_words": j - i}
                             for i, j in zip(edges.tolist(), [*edges[1:].tolist(), len(best)])]
                    out.append((names[mean.argmax()], min(1.0, float(mean.max())), spans))
                yield pd.DataFrame(out, columns=["lang_pred", "score", "spans"]).assign(doc_id=part.doc_id.to_numpy())[
                    ["doc_id", "lang_pred", "score", "spans"]]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(labelled, (
        f"doc_id {id_type}, lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents of a folder, learned from two thirds of them.

    The third whose ids have a CRC-32 of remainder 1 is held out.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(training_texts(docs.where(~held_out)))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
