"""Exact removal of repeated byte strings by sorting sampled suffixes.

Every string of ``LENGTH`` bytes has an anchor: among the 12-byte tokens inside
it, the one with the smallest hash.  Equal strings have equal anchors at equal
places, so only stretches of text around anchors are shuffled, each standing
for all suffixes that start in it, about twenty at a time.

Splitters taken from a sample of anchors cut the range of anchor hashes into
buckets of even size.  In a bucket, suffixes that share an anchor are sorted by
multikey quicksort over words of eight bytes, and neighbours that agree on
``LENGTH`` bytes are repeats.  A bucket boundary falls between two anchors, and
strings on either side of it have different anchors, so none is missed there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import ship_package
from tickframe.sources.tables import read_table

LENGTH, TOKEN = 50, 12
# Text read at once by a task, and text whose suffixes share a bucket.
CHUNK_BYTES, BUCKET_BYTES = 2 << 20, 4 << 20
# Suffixes sorted at once; those of one anchor stay together.
SORTED_SUFFIXES = 300_000
SAMPLE_TEXTS = 1000
# Sampled text that packed stretches may refer to, and how hard to pack.
SHARED_BYTES, PACK_LEVEL = 110 << 10, 5
INTERVALS = "doc_id long, first int, last int"
_ABSENT = np.uint64(0xFFFFFFFFFFFFFFFF)


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like bytes."""
    return np.ndarray((len(data),), ">u8", data + bytes(8), strides=(1,))


def find_anchors(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of places whose strings share an anchor: first place, last place,
    place of the anchor and its hash.  ``ends`` are the ends of the texts that
    ``data`` joins; no string crosses one."""
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 4
    words = _words(data + bytes(8)).astype(np.uint64)
    mixed = (words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ words[TOKEN - 8:n + TOKEN - 8]) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    # The hash in the upper half, the place in the lower: the least is the
    # leftmost of the smallest hashes.
    least = mixed >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    before = lambda size: (ends[:, None] - np.arange(1, size)).ravel()
    cut = lambda size: np.unique(before(size)[before(size) >= 0])
    least[cut(TOKEN)] = _ABSENT
    width, reach = length - TOKEN + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    whole = np.ones(len(least), bool)
    crossing = cut(length)
    whole[crossing[crossing < len(least)]] = False
    least = np.where(whole, least, _ABSENT)
    edges = np.flatnonzero(np.diff(least, prepend=_ABSENT, append=_ABSENT))
    first = edges[:-1][least[edges[:-1]] != _ABSENT] if len(edges) else edges
    last = edges[np.searchsorted(edges, first, "right")] - 1 if len(edges) else edges
    found = least[first]
    return first, last, (found & np.uint64(0xFFFFFFFF)).astype(np.int64), (found >> np.uint64(32)).astype(np.int64)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Ids, ends and joined bytes of texts, smaller ids first within a chunk."""
    for batch in batches:
        texts = [t.encode() for t in batch.text]
        sizes = np.cumsum([len(t) for t in texts])
        for _, rows in pd.Series(range(len(texts))).groupby(sizes // CHUNK_BYTES):
            order = sorted(rows, key=batch.doc_id.iloc.__getitem__)
            ends = np.cumsum([len(texts[i]) for i in order])
            yield batch.doc_id.to_numpy()[order], ends, b"".join(texts[i] for i in order)


def _pack_numbers(doc: np.ndarray, *columns: np.ndarray) -> bytes:
    """Columns of numbers, ids as steps from one to the next.  Bytes of equal
    weight stand together, as the higher ones are mostly zero."""
    columns = (np.diff(doc.astype(np.int64), prepend=0), *(c.astype(np.int32) for c in columns))
    planes = b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
    return zstandard.compress(planes, 3)


def _unpack_numbers(packed: bytes, n: int) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(-1, n)
    read = lambda a, b, kind: np.ascontiguousarray(planes[a:b].T).view(kind).ravel()
    return [np.cumsum(read(0, 8, np.int64)), *(read(i, i + 4, np.int32) for i in range(8, len(planes), 4))]


def _file_suffixes(batches: Iterator[pd.DataFrame], splitters: np.ndarray, length: int, shared: bytes) -> Iterator[pd.DataFrame]:
    """A chunk's stretches of text by bucket.  Of stretches that are equal in a
    chunk only those of the smallest id are filed; the others are settled."""
    known = zstandard.ZstdCompressionDict(shared, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=PACK_LEVEL)
    pack = zstandard.ZstdCompressor(level=PACK_LEVEL, dict_data=known).compress
    for ids, ends, data in _chunks(batches):
        first, last, anchor, hashes = find_anchors(data, ends, length)
        owner = np.searchsorted(ends, first, "right")
        seen: dict[bytes, int] = {}
        texts = [data[a:b] for a, b in zip(first.tolist(), (last + length).tolist())]
        doc = ids[owner]
        settled = np.fromiter((seen.setdefault(t, d) < d for t, d in zip(texts, doc.tolist())), bool, len(texts))
        begins = np.append(0, ends)[owner]
        bucket = np.searchsorted(splitters, hashes, "right")
        order = np.lexsort((doc, bucket))
        order = order[~settled[order]]
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(part):
                numbers = _pack_numbers(doc[part], (first - begins)[part], (anchor - first)[part], (last - first)[part])
                rows.append((int(bucket[part[0]]), len(part), numbers, pack(b"".join([texts[i] for i in part.tolist()]))))
        part = np.flatnonzero(settled)
        for some in np.array_split(part, len(part) // 10_000 + 1):
            if len(some):
                numbers = _pack_numbers(doc[some], (first - begins)[some], (last - begins)[some])
                rows.append((int(doc[some[0]] % (len(splitters) + 1)), -len(some), numbers, None))
        yield pd.DataFrame(rows, columns=["bucket", "n", "numbers", "stretches"])


def sort_suffixes(words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``length`` bytes, and
    a number for each in that order that equal ones share.

    Multikey quicksort with eight bytes as a character: after a sort by one,
    only suffixes that still have equals are sorted by the next.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, length - 7, 8), length - 8]:
        new = np.diff(group, prepend=-1) != 0
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        key = words[starts[order[tied]] + depth].astype(np.uint64)
        by = np.lexsort((key, group[tied]))
        order[tied], key = order[tied[by]], key[by]
        new[tied[1:]] |= (key[1:] != key[:-1]) & (group[tied[1:]] == group[tied[:-1]])
        group = np.cumsum(new)
    return order, group


def _runs(gone: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of unbroken runs of ``gone`` within an owner."""
    at = np.flatnonzero(gone)
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner[at], prepend=-1) != 0))
    return at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at


def _compare_suffixes(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray, doc: np.ndarray, place: np.ndarray,
                      length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all suffixes that start in some stretches; gives runs of places, by
    text, whose string also starts in a text of smaller id."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, equal = sort_suffixes(words, begins[owner] + offset, length)
    docs, gone = doc[owner[order]], np.zeros(len(order), bool)
    if len(order):
        starts = np.flatnonzero(np.diff(equal, prepend=-1))
        least = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(order))))
        gone[order] = docs > least
    a, b = _runs(gone, owner)
    return doc[owner[a]], place[owner[a]] + offset[a], place[owner[b]] + offset[b]


def _sort_bucket(rows: pd.DataFrame, length: int, shared: bytes) -> pd.DataFrame:
    """Places in a bucket whose strings also start in a text of smaller id."""
    known = zstandard.ZstdCompressionDict(shared, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parts, out, unpack = [], [], zstandard.ZstdDecompressor(dict_data=known).decompress
    for n, numbers, stretches in zip(rows.n, rows.numbers, rows.stretches):
        if n < 0:
            out.append(tuple(_unpack_numbers(numbers, -n)))
        else:
            parts.append((*_unpack_numbers(numbers, n), unpack(stretches)))
    if parts:
        doc, place, anchor, more = (np.concatenate([p[i] for p in parts]).astype(np.int64) for i in range(4))
        data = b"".join(p[4] for p in parts)
        begins = np.cumsum(more + length) - more - length
        words = _words(data)
        token = tuple(words[begins + anchor + at].astype(np.uint64) for at in (0, TOKEN - 8))
        order = np.lexsort((doc, *token[::-1]))
        group = np.cumsum(np.append(True, (np.diff(token[0][order]) != 0) | (np.diff(token[1][order]) != 0)))
        shared = np.bincount(group)[group] > 1
        order, group = order[shared], group[shared]
        # Equal stretches of several chunks are settled as a whole.
        seen: dict[bytes, int] = {}
        settled = np.fromiter((
            seen.setdefault(data[a:b], d) < d for a, b, d in zip(
                begins[order].tolist(), (begins + more + length)[order].tolist(), doc[order].tolist())), bool, len(order))
        whole, rest, group = order[settled], order[~settled], group[~settled]
        out.append((doc[whole], place[whole], (place + more)[whole]))
        # Anchors that only one stretch is left of need no sorting.
        if len(group):
            several = np.bincount(group)[group] > 1
            rest, group = rest[several], group[several]
            before = np.cumsum(more[rest] + 1) - more[rest] - 1
            batch = before[np.searchsorted(group, group)] // SORTED_SUFFIXES
            for some in np.split(rest, np.flatnonzero(np.diff(batch)) + 1):
                out.append(_compare_suffixes(words, begins[some], more[some] + 1, doc[some], place[some], length))
    doc, first, last = (np.concatenate([o[i] for o in out]) for i in range(3))
    # Neighbouring runs of a text are joined before they are sent on.
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (first[1:] > last[:-1] + 1))) if len(doc) else doc
    ends = np.append(new[1:], len(doc)) - 1 if len(doc) else new
    return pd.DataFrame({"doc_id": doc[new], "first": first[new].astype(np.int32), "last": last[ends].astype(np.int32)})


def repeated_places(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, first, last``: byte places at which a string starts that also
    starts in a text with a smaller id."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Ids are drawn first, so only the texts of the sample reach the driver.
    drawn = {r.doc_id for r in texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_TEXTS).collect()}
    sample = texts.where(F.col("doc_id").isin(drawn)).groupBy("doc_id").agg(F.min(F.substring("text", 1, 20_000)).alias("text"))
    sample = [r.text.encode() for r in sample.orderBy("doc_id").collect()]
    hashes = [find_anchors(text, np.array([len(text)]), length)[3] for text in sample]
    shared = b"".join(text[:4000] for text in sample)[:SHARED_BYTES]
    hashes = np.sort(np.concatenate([np.zeros(0, np.int64), *hashes]))
    buckets = max(1, -(-total // BUCKET_BYTES))
    splitters = np.unique(hashes[np.arange(1, buckets) * len(hashes) // buckets]) if len(hashes) else hashes
    filed = texts.mapInPandas(lambda batches: _file_suffixes(batches, splitters, length, shared), "bucket int, n int, numbers binary, stretches binary")
    return filed.groupBy("bucket").applyInPandas(lambda rows: _sort_bucket(rows, length, shared), INTERVALS)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts in a document with a smaller id.

    Takes ``doc_id`` (whole numbers) and ``text``; other columns are ignored.
    Returns for each row ``doc_id, kept`` (the remaining bytes), ``n_bytes``
    and ``spans``, the removed runs as ``start, size``.  Strings are judged on
    the input, overlapping ones included.  Null texts count as empty, rows
    with a null id are kept whole, and rows of the same id don't affect each
    other.
    """
    ship_package(docs.sparkSession)
    gone = repeated_places(docs, length).groupBy(F.col("doc_id").alias("gone_id")).agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    @F.pandas_udf("kept binary, spans array<struct<start:int,size:int>>")
    def cut(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        out = []
        for t, a, b in zip(text, first, last):
            if t is None:
                out.append((None, []))
                continue
            data = np.frombuffer(t.encode(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, a, 1)
            np.add.at(depth, b + length, -1)
            edges = np.flatnonzero(np.diff(covered := np.cumsum(depth)[:-1] > 0, prepend=False, append=False)).tolist()
            out.append((data[~covered].tobytes(), [{"start": i, "size": j - i} for i, j in zip(edges[::2], edges[1::2])]))
        return pd.DataFrame(out, columns=["kept", "spans"])

    text = F.coalesce("text", F.lit(""))
    joined = docs.select("doc_id", text.alias("text")).join(gone, F.col("doc_id") == F.col("gone_id"), "left")
    joined = joined.withColumn("cut", cut(F.when(F.col("gone_id").isNotNull(), F.col("text")), "first", "last"))
    return joined.select(
        "doc_id", F.coalesce("cut.kept", F.col("text").cast("binary")).alias("kept"),
        F.octet_length("text").cast("long").alias("n_bytes"), F.col("cut.spans").alias("spans"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of all documents of a folder without repeated strings."""
    done = remove_repeats(read_table(spark, folder, "documents"))
    return done.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
