"""Benchmark decontamination: find documents that carry benchmark items.

Every window of a text that is as long as a benchmark item and shares some
shingle with the benchmark gets a SimHash over its words.  Items within
``MAX_BITS`` bits are found in a multi-index: fingerprints that close agree on
one of four blocks up to two bits, and each item is filed under all such
values.  A window then counts as a copy if it holds enough of the item's
shingles, weighted by how rare they are among the items.

Windows without a common shingle have no similarity at all, so leaving them
out loses nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.graph import reliable
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

SHINGLE = 5
MIN_SIMILARITY = 0.8
MAX_BITS = 11
BLOCKS, BLOCK_BITS = 4, 16
# Items held by a task at once; a larger benchmark takes several passes.
ITEMS_AT_ONCE = 5000

_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_NEAR = np.array([sum(1 << i for i in x) for n in range(MAX_BITS // BLOCKS + 1)
                  for x in combinations(range(BLOCK_BITS), n)], np.int64)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_WORDS).split()


def _shingles(ids: list[int], size: int) -> Counter:
    return Counter(zip(*(ids[i:] for i in range(size))))


def _numbers(ids: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """One number for each shingle of ``size`` word ids that starts at a place."""
    out = np.zeros(len(places), np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + ids[places + i].astype(np.uint64) + np.uint64(1)
    return out


class Benchmark:
    """Search structure over items of a benchmark.

    ``shared`` says how many items of the whole benchmark have a shingle, for
    those that items outside ``items`` have too."""

    def __init__(self, items: list[tuple[int, str]], shared: dict[bytes, int] | None = None):
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        self.known = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in texts for w in words))}
        signs = np.array([xxhash.xxh64_intdigest(w) for w in self.known] or [0], np.uint64)
        # One more row, of zeros, stands for words that no item has.
        self.signs = np.zeros((len(signs) + 1, 64), np.int32)
        self.signs[:-1] = np.unpackbits(signs.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") * 2 - 1
        self.items = [(item, [self.known[w] for w in words]) for item, words in texts]
        held = Counter(s for _, ids in self.items for s in _shingles(ids, min(SHINGLE, len(ids))))
        held.update({s: n - held[s] for x, n in (shared or {}).items() if (s := tuple(self.known[w] for w in x.split()))})
        self.weights = {s: 1 / n for s, n in held.items()}
        seen, filed, prints, self.numbers = defaultdict(list), defaultdict(list), [], []
        for n, (_, ids) in enumerate(self.items):
            size = min(SHINGLE, len(ids))
            numbers, at = np.unique(_numbers(np.array(ids), np.arange(len(ids) - size + 1), size), return_index=True)
            seen[size].append(numbers)
            self.numbers.append((numbers, np.array([self.weights[tuple(ids[i:i + size])] for i in at])))
            prints.append(self._fingerprints(np.array(ids), np.array([0]), len(ids))[0])
            for block in range(BLOCKS):
                value = int(prints[-1]) >> block * BLOCK_BITS & 0xFFFF
                filed[len(ids), block].append((value ^ _NEAR, np.full(len(_NEAR), n)))
        self.seen = {size: np.unique(np.concatenate(x)) for size, x in seen.items()}
        self.prints, self.filed = np.array(prints, np.uint64), {}
        for key, found in filed.items():
            values, at = map(np.concatenate, zip(*found))
            order = np.argsort(values, kind="stable")
            self.filed[key] = values[order], at[order]
        self.lengths = sorted({len(ids) for _, ids in self.items})

    def _fingerprints(self, ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        sums = np.zeros((len(ids) + 1, 64), np.int32)
        np.cumsum(self.signs[ids], axis=0, out=sums[1:])
        return self._packed(sums, starts, length)

    @staticmethod
    def _packed(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        ends = np.minimum(starts + length, len(sums) - 1)
        return np.packbits(sums[ends] > sums[starts], axis=1, bitorder="little").view(np.uint64)[:, 0]

    def _near(self, prints: np.ndarray, length: int) -> set[tuple[int, int]]:
        """(item, window) within ``MAX_BITS`` bits among items of a length."""
        out = set()
        for block in range(BLOCKS):
            values, items = self.filed[length, block]
            want = (prints >> np.uint64(block * BLOCK_BITS)).astype(np.int64) & 0xFFFF
            low, high = np.searchsorted(values, want), np.searchsorted(values, want, "right")
            windows = np.repeat(np.arange(len(want)), high - low)
            at = items[np.arange(len(windows)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            near = np.bitwise_count(prints[windows] ^ self.prints[at]) <= MAX_BITS
            out.update(zip(at[near].tolist(), windows[near].tolist()))
        return out

    def _weights(self, shingles: np.ndarray, item: int) -> np.ndarray:
        """Weight of each shingle if the item has it, else 0."""
        numbers, weights = self.numbers[item]
        at = np.minimum(np.searchsorted(numbers, shingles), len(numbers) - 1)
        return np.where(numbers[at] == shingles, weights[at], 0.0)

    def search(self, text: str | None, similarity: float) -> list[tuple[int, float]]:
        """Items found in a text, each with its best similarity."""
        words, nothing = words_of(text), len(self.known)
        ids = np.fromiter(map(self.known.get, words, repeat(nothing)), np.int64, len(words))
        hits, foreign = {}, np.append(0, np.cumsum(ids == nothing))
        for size, held in self.seen.items():
            # Only words of the benchmark can make one of its shingles.
            places = np.flatnonzero(foreign[size:] == foreign[:-size])
            want = _numbers(ids, places, size)
            there = held[np.minimum(np.searchsorted(held, want), len(held) - 1)] == want
            hits[size] = places[there], want[there]
        if not any(len(places) for places, _ in hits.values()):
            return []
        sums = np.zeros((len(ids) + 1, 64), np.int32)
        np.cumsum(self.signs[ids], axis=0, out=sums[1:])
        found = {}
        for length in self.lengths:
            size = min(SHINGLE, length)
            places, numbers = hits[size]
            edge = np.zeros(len(ids) + 2, np.int64)
            np.add.at(edge, np.maximum(0, places - length + size), 1)
            np.add.at(edge, places + 1, -1)
            starts = np.flatnonzero(np.cumsum(edge)[:max(1, len(ids) - length + 1)] > 0)
            if not len(starts):
                continue
            near = defaultdict(set)
            for item, window in self._near(self._packed(sums, starts, length), length):
                near[item].add(window)
            for item, windows in near.items():
                # Shingles that a window repeats count once too often here, so
                # this is an upper bound, and most windows need no exact count.
                sum_to = np.append(0, np.cumsum(self._weights(numbers, item)))
                if not sum_to[-1]:
                    continue
                first = starts[sorted(windows)]
                most = sum_to[np.searchsorted(places, first + length - size, "right")] - sum_to[np.searchsorted(places, first)]
                total = sum(self.weights[s] * n for s, n in _shingles(self.items[item][1], size).items())
                for k in np.argsort(-most, kind="stable"):
                    if most[k] < max(similarity, found.get(item, 0)) * total - 1e-9:
                        break
                    share = self._similarity(ids[first[k]:first[k] + length].tolist(), item)
                    if share >= similarity:
                        found[item] = max(share, found.get(item, 0))
                        if most[k] <= share * total + 1e-9:
                            break
        return [(self.items[i][0], share) for i, share in sorted(found.items())]

    def _similarity(self, window: list[int], item: int) -> float:
        """Share of the item's shingle weight that the window holds."""
        ids = self.items[item][1]
        size = min(SHINGLE, len(ids))
        wanted, there = _shingles(ids, size), _shingles(window, size)
        total = sum(n * self.weights[s] for s, n in wanted.items())
        return sum(min(n, there[s]) * self.weights[s] for s, n in wanted.items() if s in there) / total


def _shared_shingles(items: DataFrame) -> DataFrame:
    """``shingle, n, passes``: number of items that have a shingle, for those
    that occur in several passes."""
    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(n, b" ".join(s)) for n, text in zip(batch["pass"], batch.text) if (words := words_of(text))
                    for s in _shingles(words, min(SHINGLE, len(words)))]
            yield pd.DataFrame(rows, columns=["pass", "shingle"])

    found = items.select("pass", "text").mapInPandas(shingles, "pass long, shingle binary")
    return found.groupBy("shingle").agg(F.count("*").alias("n"), F.collect_set("pass").alias("passes")).where("size(passes) > 1")


def find_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Benchmark items in documents: ``doc_id, item_id, similarity``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``;
    other columns are ignored.  A document gets a row for each item that it
    carries, so clean ones have none; repeated rows repeat theirs.  Null and
    empty texts match nothing, on either side.  Items of fewer than five words
    are compared as a whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    types = (docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString())
    items = items.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    # Weights are those of the whole benchmark, however many passes it takes.
    shared = reliable(_shared_shingles(items)) if passes > 1 else None
    out = None
    for n in range(passes):
        part = items.where(F.col("pass") == n).select("item_id", "text").orderBy("item_id", "text")
        counts = shared.where(F.array_contains("passes", F.lit(n).cast("long"))).select("shingle", "n").collect() if shared is not None else []
        held = spark.sparkContext.broadcast(Benchmark([tuple(r) for r in part.collect()], {bytes(r.shingle): r.n for r in counts}))

        def found(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(i, *hit) for i, text in zip(batch.doc_id, batch.text) for hit in held.value.search(text, similarity)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity"])

        rows = docs.select("doc_id", "text").mapInPandas(found, "doc_id {}, item_id {}, similarity double".format(*types))
        out = rows if out is None else out.union(rows)
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder that carry items of its benchmark table."""
    return find_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
