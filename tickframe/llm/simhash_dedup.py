"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

Two fingerprints that differ in few bits share an anchor: a codeword of a
perfect covering code.  Every fingerprint has one home anchor within the
covering radius.  It is also sent to all anchors within the radius plus the
permitted distance, among them the home of each fingerprint that close, so
comparing homes with visitors anchor by anchor finds every link.

The anchors are pairs of binary Golay codewords (23 bits, radius 3) over the
lowest 46 bits, which makes 2**24 anchors and about 60 visits a fingerprint
at two bits.  Distances on 46 bits never exceed those on 64, so nothing is
missed, and the comparison itself looks at all 64.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.graph import connected_components, reliable
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

CODE_BITS, CODE_RADIUS = 23, 3
GOLAY_POLYNOMIAL = 0b110001110101
HALF = (1 << CODE_BITS) - 1
# Lower-cases A-Z; every other byte, UTF-8 sequences included, stays.
LOWER = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def simhash(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint: a bit is set if more than half of the
    shingles' XXH64 values have it.  No words give 0; fewer words than a
    shingle count as one shingle."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    line = np.frombuffer(joined := b" ".join(words), np.uint8)
    gaps = np.flatnonzero(line == 32)
    size = min(shingle, len(words))
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][size - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    # One histogram of byte values per byte position gives the bit counts.
    cells = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = (2 * counts > len(hashes)).ravel()
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _syndrome(x: int) -> int:
    for i in range(CODE_BITS - 1, 10, -1):
        if x >> i & 1:
            x ^= GOLAY_POLYNOMIAL << (i - 11)
    return x


@lru_cache(1)
def _coset_steps(distance: int) -> list[list[np.ndarray]]:
    """For each syndrome, the differences to codewords: first the one within
    the radius, then those one bit further out, and so on."""
    unit = [_syndrome(1 << i) for i in range(CODE_BITS)]
    steps = [[[] for _ in range(distance + 1)] for _ in range(2048)]
    for weight in range(CODE_RADIUS + distance + 1):
        for places in combinations(range(CODE_BITS), weight):
            s = 0
            for i in places:
                s ^= unit[i]
            steps[s][max(0, weight - CODE_RADIUS)].append(sum(1 << i for i in places))
    return [[np.array(x, np.int64) for x in row] for row in steps]


@lru_cache(1)
def _syndromes() -> np.ndarray:
    """Syndrome of every value of the lower 12 and of the upper 11 bits."""
    return np.array([_syndrome(x) for x in range(1 << 12)] + [_syndrome(x << 12) for x in range(1 << 11)])


def anchors(fingerprints: np.ndarray, distance: int = 2) -> list[np.ndarray]:
    """Anchors that each fingerprint visits; its home comes first."""
    table, steps = _syndromes(), _coset_steps(distance)
    low, high = fingerprints & HALF, fingerprints >> CODE_BITS & HALF
    syndrome = lambda x: table[x & 4095] ^ table[4096 + (x >> 12)]
    out = []
    for a, b, s, t in zip(low, high, syndrome(low), syndrome(high)):
        near, far = steps[s], steps[t]
        out.append(np.concatenate([
            ((a ^ near[i])[:, None] | (b ^ far[j]) << CODE_BITS).ravel()
            for i in range(distance + 1) for j in range(distance + 1 - i)]))
    return out


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints at most ``distance`` bits
    apart, from a table with one row per ``fingerprint``."""

    @F.pandas_udf("array<bigint>")
    def visits(x: pd.Series) -> pd.Series:
        return pd.Series(anchors(x.to_numpy(), distance))

    at = reliable(prints.select("fingerprint", visits("fingerprint").alias("at")))
    homes = at.select(F.col("fingerprint").alias("a"), F.col("at")[0].alias("anchor"))
    visitors = at.select(F.col("fingerprint").alias("b"), F.explode("at").alias("anchor"))
    return homes.join(visitors, "anchor").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    ).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row per
    input row: ``doc_id, fingerprint`` as 16 hex digits and ``component_id``,
    the smallest id in the group.  Null, empty and blank texts have
    fingerprint zero and are linked like any other.  Null ids get a row but
    never name a group with other ids.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in text], dtype="int64")

    prints = reliable(docs.select("doc_id", fingerprint("text").alias("fingerprint")))
    # Equal fingerprints meet in a partial aggregation; only distinct ones go on.
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(classes.select("fingerprint"), distance))
    linked = classes.join(parts, F.col("fingerprint") == F.col("node"))
    firsts = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    moved = linked.join(firsts, "component").select("fingerprint", "group_id")
    named = classes.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder."""
    return simhash_groups(read_table(spark, folder, "documents"))
