"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation of the centred vectors is learned so that their signs make balanced
binary codes that keep angles well.  The code is cut into parts, one hash
table each, and vectors that agree on any part are compared by the cosine of
the original vectors.  A large bucket is cut into blocks, and separate tasks
compare each block with each other, so no bucket has to fit into one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.graph import connected_components, reliable
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

MIN_COSINE = 0.95
# Vectors that the rotation is learned from; all of them are coded and compared.
TRAINING_ROWS = 20_000
TABLES, PART_BITS = 8, 12
# Vectors of a bucket that are compared with as many others at once.
BLOCK_ROWS = 1500


def learn_rotation(vectors: np.ndarray, bits: int = TABLES * PART_BITS, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code.

    Principal directions first, then rotations that bring the projected
    vectors closer to the corners of the cube, each the best one for the
    present corners.  If vectors have fewer dimensions than the code has bits,
    further random rotations of the same directions fill up the code.
    """
    centre = vectors.mean(0)
    x = vectors - centre
    _, directions = np.linalg.eigh(x.T @ x)
    random, parts, left = np.random.default_rng(0), [], bits
    while left > 0:
        size = min(left, x.shape[1])
        base = directions[:, ::-1][:, :size]
        projected = x @ base
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0))
            turn = u @ v
        parts.append(base @ turn)
        left -= size
    return centre, np.concatenate(parts, axis=1)


def unit(column: pd.Series) -> np.ndarray:
    """Vectors of length one in double precision."""
    x = np.stack(column.to_numpy()).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _cell(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between two blocks of a bucket, or within one.

    Gives every linked vector its number of partners, copies included, and the
    smallest vector of its connected part here, instead of every pair.  A pair
    counts in the first table where it meets.
    """
    table, row, column = group.table.iloc[0], group.row.iloc[0], group.column.iloc[0]
    left, right = group[group.block == row], group[group.block == column]
    if not len(left) or not len(right):
        return pd.DataFrame({"rep": [], "n": [], "other": []})
    linked = unit(left.embedding) @ unit(right.embedding).T >= cosine
    a, b = np.nonzero(linked)
    code_a, code_b = (np.stack(side.code.to_numpy()) for side in (left, right))
    ids_a, ids_b = left.rep.to_numpy(), right.rep.to_numpy()
    new = (code_a[a, :table] != code_b[b, :table]).all(1) & (ids_a[a] != ids_b[b])
    a, b = a[new], b[new]
    n_a = np.bincount(a, right.copies.to_numpy()[b], len(left))
    out = [(ids_a, n_a)]
    if row != column:
        out.append((ids_b, np.bincount(b, left.copies.to_numpy()[a], len(right))))
    # Smallest ids travel along the links until nothing changes.
    low_a, low_b = ids_a.copy(), ids_b.copy()
    while True:
        before = low_a.copy(), low_b.copy()
        np.minimum.at(low_a, a, low_b[b])
        np.minimum.at(low_b, b, low_a[a])
        if (before[0] == low_a).all() and (before[1] == low_b).all():
            break
    found = pd.concat([pd.DataFrame({"rep": ids, "n": n, "other": low}) for (ids, n), low in zip(out, (low_a, low_b))])
    return found[found.n > 0]


def link_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Links among all vectors: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    One row comes back for each input row.  ``n_links`` counts the other rows
    with a cosine of at least ``cosine``, ``component_id`` is the smallest id
    reachable by links and ``kept`` tells whether that is the row's own.
    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing, as do vectors of a length other than the commonest.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    # Equal vectors are compared once, as one row with a number of copies.
    same = vectors.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    same = reliable(same)
    length = same.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    alike = same.where(F.size("embedding") == length.n)
    sample = alike.orderBy(F.xxhash64("rep")).limit(training_rows).select("embedding").toPandas()
    centre, turn = learn_rotation(unit(sample.embedding))

    @F.pandas_udf("array<int>")
    def code(column: pd.Series) -> pd.Series:
        bits = (unit(column) - centre) @ turn > 0
        parts = bits.reshape(len(column), TABLES, PART_BITS) @ (1 << np.arange(PART_BITS))
        return pd.Series(list(parts.astype(np.int32)))

    coded = reliable(alike.withColumn("code", code("embedding")))
    filed = coded.select("*", F.posexplode("code").alias("table", "bucket"))
    # A bucket of several blocks becomes a grid of cells.
    blocks = filed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("rows"))
    cells = filed.join(blocks.where("rows > 1").drop("rows"), ["table", "bucket"]).withColumn("block", F.expr("pmod(xxhash64(rep), blocks)"))
    cells = cells.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "rep", "copies", "embedding", "code", "table", "bucket", "block", F.least("block", "with").alias("row"), F.greatest("block", "with").alias("column"))
    rep_type = vectors.schema["vec_id"].dataType.simpleString()
    found = reliable(cells.groupBy("table", "bucket", "row", "column").applyInPandas(
        lambda group: _cell(group, cosine), f"rep {rep_type}, n long, other {rep_type}"))

    parts = connected_components(found.select("rep", "other"))
    counts = found.groupBy("rep").agg(F.sum("n").alias("n"))
    named = same.join(counts, "rep", "left").join(parts, F.col("rep") == F.col("node"), "left").select(
        F.col("embedding").alias("vector"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    own = vectors.select("vec_id", F.when(sound, F.col("embedding")).alias("vector")).join(named, "vector", "left")
    part = F.coalesce("component_id", "vec_id")
    return own.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), part.alias("component_id"),
        F.coalesce(part == F.col("vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links among all vectors of a folder."""
    return link_vectors(read_table(spark, folder, "embeddings"))
