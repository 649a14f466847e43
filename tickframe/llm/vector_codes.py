"""Vectors compressed to a few bytes by one learned codebook per part.

A vector of whole numbers is cut into equal parts, and each part is stored as
the index of the nearest entry in the codebook of its position.  Codebooks are
learned by Lloyd's method over all vectors.  Each entry's members live with
the entry's owners: tasks that sum their own members when the codebook is
updated.  After an update only the parts whose nearest entry changed travel to
their new owners; all others stay where they are.  A popular entry has several
owners, so that no task holds more than its share.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.graph import reliable
from tickframe.llm.topn import first_rows
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Parts that one task holds on average, and how finely popular entries are spread.
TASK_PARTS, PIECES = 2_000_000, 8
SLICE = 16_384


def sound(vector: str = "embedding") -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_parts(vectors: Iterable, parts: int = PARTS) -> np.ndarray:
    """Vectors as whole numbers ``floor(1024 * x)``, shaped (vector, part,
    place); zeros fill up a length that the parts don't divide."""
    x = np.floor(np.stack(list(vectors)).astype(float) * SCALE)
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
    top = np.abs(x).max(initial=0)
    kind = next((t for t in (np.int16, np.int32) if top <= np.iinfo(t).max), None)
    x = x.astype(kind) if kind else np.array([int(v) for v in x.ravel()], object).reshape(x.shape)
    return x.reshape(len(x), parts, -1)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower one if two are as near,
    and the squared distance.  Exact: doubles as far as they hold all whole
    numbers that occur, Python's own numbers beyond."""
    top = 2 * max(int(np.abs(x.astype(object) if x.dtype == object else x.astype(np.int64)).max(initial=0)) for x in (parts, book))
    kind = float if top * top * max(1, book.shape[1]) < 2**53 else object
    entries = book.astype(kind)
    size = (entries * entries).sum(1)
    index, distance = [], []
    for at in range(0, len(parts), SLICE):
        x = parts[at:at + SLICE].astype(kind)
        apart = size - 2 * (x @ entries.T)
        best = apart.argmin(1)
        index.append(best)
        distance.append(apart[np.arange(len(x)), best] + (x * x).sum(1))
    return np.concatenate(index), np.concatenate(distance)


def _owner(task: int) -> int:
    return task


def _together(rows: Iterable) -> tuple[np.ndarray, np.ndarray] | None:
    """All members of a task: the entries they belong to, and the parts."""
    blocks = [block for _, block in rows]
    return tuple(np.concatenate(x) for x in zip(*blocks)) if blocks else None


def _assign(task: int, rows: Iterable, books: np.ndarray) -> Iterator:
    """Old and new entry of every member.  Entries of all codebooks are numbered
    through; members without an entry yet carry -1 - position."""
    if (members := _together(rows)) is None:
        return
    old, parts = members
    new, entries = np.empty_like(old), books.shape[1]
    position = np.where(old < 0, -1 - old, old // entries)
    for p, book in enumerate(books):
        own = np.flatnonzero(position == p)
        if len(own):
            new[own] = p * entries + nearest(parts[own], book)[0]
    yield task, (old, new, parts)


def _staying(rows: Iterable) -> Iterator:
    for task, (old, new, parts) in rows:
        yield task, (new[same := old == new], parts[same])


def _moving(rows: Iterable, owners: np.ndarray, tasks: int) -> Iterator:
    """Members that change their entry, in one block for each new owner."""
    for task, (old, new, parts) in rows:
        moved = np.flatnonzero(old != new)
        to = (new[moved] + (task + np.arange(len(moved))) % owners[new[moved]]) % tasks
        order = np.argsort(to, kind="stable")
        to, moved = to[order], moved[order]
        for some in np.split(np.arange(len(to)), np.flatnonzero(np.diff(to)) + 1):
            if len(some):
                yield int(to[some[0]]), (new[moved[some]], parts[moved[some]])


def _counted(rows: Iterable, cells: int) -> Iterator:
    yield sum((np.bincount(new, minlength=cells) for _, (_, new, _) in rows), np.zeros(cells, np.int64))


def _summed(rows: Iterable, cells: int, width: int) -> Iterator:
    """Members and their sum for each entry, from the members held here."""
    out = np.zeros((cells, width + 1), object)
    if (members := _together(rows)) is not None:
        entry, parts = members
        order = np.argsort(entry, kind="stable")
        found, starts = np.unique(entry[order], return_index=True)
        kind = object if parts.dtype == object else np.int64
        if len(found):
            out[found, 0] = np.diff([*starts.tolist(), len(entry)])
            out[found, 1:] = np.add.reduceat(parts[order], starts, dtype=kind)
    yield out


def _placed(members: RDD, books: np.ndarray, tasks: int) -> tuple[RDD, RDD]:
    """Members at the owners of their nearest entries, and the kept step they come from."""
    cells = books.shape[0] * books.shape[1]
    assigned = members.mapPartitionsWithIndex(lambda task, rows: _assign(task, rows, books), True).persist()
    sizes = assigned.mapPartitions(lambda rows: _counted(rows, cells)).treeReduce(np.add)
    owners = np.maximum(1, -(-sizes * PIECES * tasks // max(1, sizes.sum())))
    moved = assigned.mapPartitions(lambda rows: _moving(rows, owners, tasks)).partitionBy(tasks, _owner)
    if members.partitioner is None:  # nobody has an owner yet
        return moved, assigned
    return assigned.mapPartitions(_staying, True).union(moved), assigned


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, shaped (part, entry, place), learned from all vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; vectors that are not
    :func:`sound` and those of another length than the commonest are left out.
    The codebooks start as the parts of the smallest ids; fewer vectors give
    fewer entries, none gives none.  Each round assigns every part to its
    nearest entry and moves each entry to the floored mean of its parts; an
    entry without parts stays.  The result does not depend on partitioning.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where(sound()).select("vec_id", "embedding")
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return np.zeros((parts, 0, 0), np.int64)
    usable = usable.where(F.size("embedding") == length.n)
    first = first_rows(usable, entries, "vec_id", "embedding").collect()
    books = whole_parts([row.embedding for row in first], parts).transpose(1, 0, 2).astype(object)
    cells, width = books.shape[0] * books.shape[1], books.shape[2]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = whole_parts(batch.embedding, parts)
                position = np.tile(-1 - np.arange(parts, dtype=np.int32), len(x))
                yield pd.DataFrame({"block": [pickle.dumps((position, x.reshape(-1, width)))]})

    members = usable.select("embedding").mapInPandas(cut, "block binary").rdd.map(lambda row: (0, pickle.loads(row.block)))
    tasks = max(spark.sparkContext.defaultParallelism, -(-length["count"] * parts // TASK_PARTS))
    kept = []
    for _ in range(rounds):
        members, assigned = _placed(members, books, tasks)
        kept.append(assigned)
        sums = members.mapPartitions(lambda rows: _summed(rows, cells, width)).treeReduce(np.add)
        used = np.flatnonzero(sums[:, 0])
        books = books.reshape(cells, width).copy()
        books[used] = sums[used, 1:] // sums[used, :1]
        books = books.reshape(parts, -1, width)
        if len(kept) > 2:  # the last two steps suffice to go on from after a loss
            kept.pop(0).unpersist()
    for assigned in kept:
        assigned.unpersist()
    return books


def encode(books: np.ndarray, vector: str = "embedding") -> Column:
    """Struct of ``code``, two hex digits (more for over 256 entries) a part,
    and ``error``, the squared distance to what the code stands for.  Null for
    vectors that are not :func:`sound` or of another length than the codebooks';
    an error beyond a long is null."""
    parts, entries, width = books.shape
    digits = max(2, len(f"{entries - 1:x}"))

    @F.pandas_udf("code string, error long")
    def codes(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": pd.Series(None, column.index, object), "error": pd.Series(None, column.index, "Int64")})
        fits = column.map(lambda v: v is not None and entries > 0 and -(-len(v) // parts) == width).to_numpy(bool)
        if fits.any():
            x = whole_parts(column[fits], parts)
            found = [nearest(x[:, p], book) for p, book in enumerate(books)]
            names = np.array([f"{i:0{digits}x}" for i in range(entries)], object)
            out.loc[fits, "code"] = sum((names[index] for index, _ in found[1:]), names[found[0][0]])
            error = sum(distance.astype(object) for _, distance in found)
            out.loc[fits, "error"] = pd.array([int(e) if e < 2**63 else None for e in error], "Int64")
        return out

    return codes(F.when(sound(vector), F.col(vector)))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every sound vector of a folder, the error summed over
    each label, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings").where(sound())
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    coded = reliable(vectors.select("vec_id", "label", encode(books).alias("_")).select("vec_id", "label", "_.*"))
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
