"""Byte-pair encoding and decoding of whole texts, long ones in parallel halves.

White space separates tokens in the vocabularies served here, so a text's ids
are those of its words in order, and a worker encodes each distinct word once.

A text longer than one piece is halved until the pieces are short, without
regard to words.  The pieces are encoded by separate tasks and joined as a
tree.  Around each join a window is encoded again and grows until it gives a
token that the left side also has and a token that the right side also has,
at the same places.  Every adjacent pair of tokens is then one that the
encoder itself made, and such a sequence is the encoding of the whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.session import ship_package
from tickframe.sources.tables import read_table

PIECE_CHARS = 1 << 16
FIRST_WINDOW = 64
# Words kept per worker process, and as many older ones.
KNOWN_WORDS = 250_000
RESULT = "ids array<int>, decoded string"

Piece = tuple[int, int, list[tuple[int, int, int]]]


@lru_cache(1)
def load(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_piece(tokenizer: Tokenizer, text: str, start: int, end: int) -> Piece:
    """Tokens of ``text[start:end]`` as (id, from, to), places counted in the text."""
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    return start, end, [(i, a + start, b + start) for i, (a, b) in zip(found.ids, found.offsets)]


def join_pieces(tokenizer: Tokenizer, text: str, left: Piece, right: Piece) -> Piece:
    """Encoding of two neighbouring pieces as one."""
    start, cut, before = left
    _, end, after = right
    width = FIRST_WINDOW
    while True:
        a, b = max(start, cut - width), min(end, cut + width)
        window = encode_piece(tokenizer, text, a, b)[2]
        head = (0, 0) if a == start else _meet(before, window)
        tail = (0, 0) if b == end else _meet(after[::-1], window[::-1])
        if head and tail:
            kept = window[head[1]:len(window) - tail[1]]
            return start, end, before[:head[0]] + kept + after[len(after) - tail[0]:]
        width *= 2


def _meet(side: list, window: list) -> tuple[int, int] | None:
    """Where the window first has a token of ``side``: tokens to keep of the
    side, and tokens to skip in the window.  Tokens that share a character
    with a neighbour have no place of their own and don't count."""
    first, last = window[0][1:] if window else (0, 0), window[-1][1:] if window else (0, 0)
    low, high = min(first[0], last[0]), max(first[1], last[1])
    places = {}
    for i in range(len(side) - 1, -1, -1):
        if low <= side[i][1] and side[i][2] <= high:
            places[side[i]] = i
        elif places:
            break
    for j, token in enumerate(window):
        alone = all(window[k][1:] != token[1:] for k in (j - 1, j + 1) if 0 <= k < len(window))
        if alone and token in places:
            return places[token], j
    return None


def join_tree(tokenizer: Tokenizer, text: str, pieces: list[Piece]) -> list[int]:
    """Ids of the whole text from the encodings of its pieces."""
    while len(pieces) > 1:
        pairs = [join_pieces(tokenizer, text, *pieces[i:i + 2]) for i in range(0, len(pieces) - 1, 2)]
        pieces = pairs + pieces[2 * len(pairs):]
    return [t[0] for t in pieces[0][2]]


def _parts(word: str) -> tuple[str, ...]:
    """Parts of a word that are encoded apart: letters, and marks at the end.

    Capitals give the same ids as small letters.  Letters from U+0300 on may
    combine with others once they are small, so such words stay as they are.
    """
    letters = word.rstrip(".,;:!?|&%$#*)")
    if not letters.isalpha() or not letters.isascii() and (max(letters) >= "\u0300" or "\u0130" in letters):
        return ()
    return (letters.lower(),) if letters == word else (letters.lower(), word[len(letters):])


@lru_cache(1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process, so later tasks know earlier words."""
    return WordEncoder(vocabulary)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    A word's ids are kept as the bytes of 32-bit numbers, so those of a text
    are one concatenation.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer, self.known, self.older = load(vocabulary), {}, {}
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        names = [""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            names[i] = token
        self.names = pa.array(names)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.is_last = np.array([bool(suffix) and name.endswith(suffix) for name in names])

    def encode(self, texts: list[str]) -> pa.ListArray:
        # Rarer white space stays inside words, where the tokenizer drops it.
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.older, self.known = self.known, {}
        self._learn(set(filterfalse(self.known.__contains__, chain.from_iterable(split))))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The decoded texts, special tokens included."""
        if self.tokenizer.decoder is not None:
            return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        # Without a decoder of its own, a vocabulary's tokens are joined by spaces.
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")

    def _learn(self, words: set[str]) -> None:
        """Add the ids of new words; a word is made of its letters in lower case and its final marks."""
        known, older = self.known, self.older
        new = {}
        for word in words:
            if word in older:
                known[word] = older[word]
            else:
                new[word] = _parts(word)
        parts = list({p for pair in new.values() for p in pair if p not in known})
        known.update(zip(parts, self._encode_parts(parts)))
        whole = [word for word, pair in new.items() if not pair]
        known.update(zip(whole, self._encode_each(whole)))
        for word, pair in new.items():
            if pair:
                known[word] = known[pair[0]] if len(pair) == 1 else known[pair[0]] + known[pair[1]]

    def _encode_each(self, words: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.int32).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of runs of letters or marks, encoded as one text and told apart
        by the tokens that end a run."""
        found = self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.int32)
        ends = (4 * (np.flatnonzero(self.is_last[ids]) + 1)).tolist()
        if len(ends) != len(parts):
            return self._encode_each(parts)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


def encode_texts(docs: DataFrame, vocabulary: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every text, and the text they decode to.

    ``docs`` has ``doc_id, text``; other columns are ignored.  ``vocabulary``
    is the content of a ``tokenizers`` JSON file.  Returns one row per input
    row, repeated rows included: ``doc_id, ids array<int>, decoded string``.
    A null text is encoded as an empty one and gives no ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, encoder.decode(ids)], ["doc_id", "ids", "decoded"])

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load(shared.value)
        for batch in batches:
            tokens = [np.array(encode_piece(tokenizer, x, 0, len(x))[2], np.int64).ravel() for x in batch.piece]
            yield batch.assign(tokens=tokens)

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        tokenizer, group = load(shared.value), group.sort_values("at")
        text, place, parts = "".join(group.piece), 0, []
        for piece, tokens in zip(group.piece, group.tokens):
            parts.append((place, place + len(piece), [
                (i, a + place, b + place) for i, a, b in np.reshape(tokens, (-1, 3)).tolist()]))
            place += len(piece)
        ids = join_tree(tokenizer, text, parts)
        return pd.DataFrame({
            "doc_id": group.doc_id[:1], "copies": group.copies[:1], "ids": [np.array(ids, np.int32)],
            "decoded": [tokenizer.decode(ids, skip_special_tokens=False)]})

    short = texts.where(F.length("text") <= piece_chars).mapInArrow(whole, f"doc_id {id_type}, {RESULT}")
    # Halving k times leaves pieces of at most piece_chars characters.
    halves = F.pow(F.lit(2), F.ceil(F.log2(F.length("text") / piece_chars))).cast("int")
    size = F.ceil(F.length("text") / F.col("halves")).cast("int")
    long = (
        texts.where(F.length("text") > piece_chars).groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
        .withColumn("halves", halves).withColumn("size", size).withColumn("text_key", F.sha2("text", 256))
        .select("doc_id", "text_key", "copies", "text", "size", F.explode(F.expr("sequence(0, halves - 1)")).alias("at"))
        .select("doc_id", "text_key", "copies", "at", F.expr("substring(text, at * size + 1, size)").alias("piece")))
    long = long.repartition(F.col("text_key"), F.col("at")).mapInPandas(
        pieces, f"doc_id {id_type}, text_key string, copies long, at int, piece string, tokens array<bigint>")
    long = long.groupBy("doc_id", "text_key").applyInPandas(joined, f"doc_id {id_type}, copies long, {RESULT}")
    return short.union(
        long.select("doc_id", "ids", "decoded", F.explode(F.expr("sequence(1, copies)"))).drop("col"))


def read_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file, by default that of ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of all documents, and digests of their ids and decoded texts."""
    done = encode_texts(read_table(spark, folder, "documents"), read_vocabulary(vocabulary_path))
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
