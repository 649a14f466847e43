"""Operators over documents against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
import re

import duckdb
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from tickframe.llm import bpe, decontaminate, language, licenses, quality, simhash_dedup, substring_dedup

SCHEMA = "doc_id long, text string, lang string, fingerprint string, component string, gone_lines int"


def prose(seed: int, words: int, letters: str = "etaoinshrdlu") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 9))) for _ in range(words))


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


LONG = prose(1, 60)
TEXTS = [
    (0, LONG), (1, LONG), (2, edited(LONG, 30)), (3, None), (4, ""), (5, " \n "), (6, "word"), (7, "Word"),
    (8, prose(2, 80) + "\n" + LONG + "\n" + prose(3, 20)), (9, prose(4, 5000)), (10, prose(5, 40) + "\n" + prose(5, 40)),
    (11, "é" * 70 + prose(6, 30)), (12, "é" * 70), (13, prose(7, 30)), (13, prose(7, 30)), (None, LONG),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "x", "y", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(items, linked):
    """Smallest id reachable from each, by plain search."""
    least = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_simhash_groups_match_all_pairs(spark, docs):
    got = simhash_dedup.simhash_groups(docs).collect()
    assert len(got) == len(TEXTS)
    prints = {i: plain_simhash(t) for i, t in TEXTS if i is not None}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = groups(prints, links)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == {
        (i, f"{prints[i]:016x}", want[i]) for i in prints}


def test_near_fingerprints_share_an_anchor(spark):
    r = random.Random(3)
    base = [r.getrandbits(63) for _ in range(40)]
    near = [x ^ sum(1 << b for b in r.sample(range(63), r.randint(0, 3))) for x in base]
    rows = spark.createDataFrame([(x,) for x in {*base, *near}], "fingerprint long")
    got = {tuple(x) for x in simhash_dedup.near_links(rows).collect()}
    assert got == {(a, b) for a in {*base, *near} for b in {*base, *near} if a < b and (a ^ b).bit_count() <= 2}


def test_repeated_strings_match_a_byte_scan(docs, monkeypatch):
    # Small chunks and buckets, so that repeats lie in different ones.
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 2000)
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    data = {i: (t or "").encode() for i, t in TEXTS if i is not None}
    first = {}
    for i in sorted(data):
        for p in range(len(data[i]) - 49):
            first.setdefault(data[i][p:p + 50], i)
    for i, text in data.items():
        gone = {q for p in range(len(text) - 49) if first[text[p:p + 50]] < i for q in range(p, p + 50)}
        assert bytes(got[i].kept) == bytes(b for p, b in enumerate(text) if p not in gone), i
        assert sum(s.size for s in got[i].spans or []) == len(gone)
    assert bytes(got[None].kept) == LONG.encode()


def test_an_empty_text_before_copies_changes_nothing(spark):
    rows = spark.createDataFrame([(0, ""), (1, LONG), (2, LONG)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(rows).collect()}
    assert got == {0: b"", 1: LONG.encode(), 2: b""}


def mistyped(text: str, letters: int, seed: int) -> str:
    """The text with so many letters replaced, anywhere."""
    r, out = random.Random(seed), list(text)
    for i in r.sample(range(len(out)), letters):
        out[i] = r.choice("xyz")
    return "".join(out)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def test_ids_equal_those_of_the_library(docs, vocabulary):
    direct = Tokenizer.from_str(vocabulary)
    got = sorted(((r.doc_id, list(r.ids), r.decoded) for r in bpe.encode_texts(docs, vocabulary, piece_chars=1000).collect()), key=str)
    ids = [(i, direct.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS]
    assert got == sorted(((i, x, direct.decode(x, skip_special_tokens=False)) for i, x in ids), key=str)


@pytest.mark.parametrize("letters", ["ea", "abAB'sÉß漢𐀀!. ", "thion", "'s"])
def test_joined_halves_equal_the_whole(vocabulary, letters):
    tokenizer, r = bpe.load(vocabulary), random.Random(5)
    for _ in range(60):
        text = "".join(r.choice(letters) for _ in range(r.choice([2, 50, 400, 900])))
        size = -(-len(text) // r.choice([2, 4, 8]))
        pieces = [bpe.encode_piece(tokenizer, text, i, min(i + size, len(text))) for i in range(0, len(text), size)]
        assert bpe.join_tree(tokenizer, text, pieces) == tokenizer.encode(text, add_special_tokens=False).ids


def test_benchmark_items_are_found(spark):
    items = [(n, prose(100 + n, 15 + 3 * n)) for n in range(12)] + [(50, "one two three"), (51, None), (52, "")]
    hidden = {1: (items[3][1], [3]), 2: (edited(items[9][1], 1), [9]), 3: (items[0][1].upper(), [0]), 4: ("one two three", [50])}
    texts = [(i, f"{prose(i, 50)} {text} {prose(i + 9, 50)}") for i, (text, _) in hidden.items()]
    texts += [(10, prose(60, 3000)), (11, None), (12, ""), (13, " ".join(items[5][1].split()[:8]))]
    got = decontaminate.find_contaminated(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(i, n) for i, (_, ns) in hidden.items() for n in ns]


def test_benchmark_size_does_not_change_similarities(spark, monkeypatch):
    item = prose(300, 24)
    # The second item has all shingles that the changed word breaks.
    other = prose(301, 10) + " " + " ".join(item.split()[6:15]) + " " + prose(302, 10)
    items = spark.createDataFrame([(0, item), (1, other), *((n, prose(300 + n, 20)) for n in range(3, 9))], "item_id long, text string")
    docs = spark.createDataFrame([(7, f"{prose(310, 40)} {edited(item, 10)} {prose(311, 40)}")], "doc_id long, text string")
    for at_once in (5000, 1):
        monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", at_once)
        (found,) = decontaminate.find_contaminated(docs, items).collect()
        assert (found.doc_id, found.item_id) == (7, 0) and found.similarity == pytest.approx(15 / 17.5)


def test_languages_of_texts_and_mixed_words():
    alphabets = {"aa": "abcde", "bb": "efghi", "cc": "xyzéa"}
    texts = [(name, prose(s, 80, letters)) for name, letters in alphabets.items() for s in range(20)]
    labeller = language.Labeller(language.fit(texts, sequences=100, rounds=25))
    for name, letters in alphabets.items():
        chance = next(labeller.label([prose(99, 300, letters)]))
        assert labeller.model.languages[chance.mean(0).argmax()] == name
    mixed = next(labeller.label([prose(98, 20, "abcd") + " " + prose(97, 20, "fghi")])).argmax(1)
    assert (mixed[:18] == 0).all() and (mixed[22:] == 1).all()


def test_texts_without_letters_have_no_language(docs):
    model = language.fit([("aa", LONG)], sequences=5, rounds=2)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert got[3].lang_pred == got[4].lang_pred == got[5].lang_pred == "und" and got[3].score == 0
    assert got[0].lang_pred == "aa" and got[0].spans[0].n_words == 60
    assert language.identify(docs, language.fit([])).where("lang_pred = 'und'").count() == len(TEXTS)


def test_quality_tells_junk_from_prose(spark):
    good = [prose(s, 20 + s) for s in range(60)]
    junk = [" | ".join(prose(s, 40).split()) for s in range(8)] + [
        " ".join(w.upper() + "!!" for w in prose(s, 40).split()) for s in range(8)] + [
        " ".join(w + " " + w + " " + w for w in prose(s, 20).split()) for s in range(8)]
    rows = [(i, t) for i, t in enumerate(good + junk + [None, "  "])]
    got = [r.quality for r in quality.with_quality(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert min(got[:60]) > 0.5 > max(got[60:]) and got[-2:] == [0, 0]


@pytest.mark.parametrize("text,names", [
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("GNU Lesser General Public License; either version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("Released under the MIT License. All rights reserved.", ["MIT", "all-rights-reserved"]),
    ("CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
    ("the licence to speak is not one", []),
    ("// SPDX-License-Identifier: Apache-2.0\nint main() {}", ["Apache-2.0"]),
    ("SPDX-License-Identifier: (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0) */", ["MIT", "GPL-2.0-or-later"]),
    ("Licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("Licences:\nMIT License\nApache License, Version 2.0\nMozilla Public License 2.0", ["MIT", "Apache-2.0", "MPL-2.0"]),
    ("1. GNU GPL\n2. MIT License", ["GPL", "MIT"]),
    ("GNU General Public License version 2 or any later version", ["GPL-2.0-or-later"]),
])
def test_license_rules(text, names):
    assert licenses.match_rules(licenses.sentence_ids(text)) == names


def test_query_digests_follow_the_operator(spark, vocabulary):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    direct = Tokenizer.from_str(vocabulary)
    for r in bpe.encoded_documents(spark, folder).collect():
        ids = direct.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
