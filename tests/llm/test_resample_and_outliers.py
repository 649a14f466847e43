"""Resampling and outlier rejection against plain versions, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tickframe.llm import outliers, resample
from tickframe.llm.topn import first_rows

SPACE = r"\x20\x09-\x0D"


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choice("etaoinshrdlu") for _ in range(r.randint(2, 9))) for _ in range(words))


ODD = [None, "", " \n\t", "word", "É é Ü ÀB ab AB", "a\x00b C-3 don't", "同じ 文 " * 30, "x y " * 40, "line one\nline one\n\nline one ", "ab " * 20000]


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(texts, target):
    own = {i: features(t) for i, t in texts.items()}
    s, t = Counter(b for _, found in own.values() for b in found), Counter(b for x in target for b in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    rows = {}
    for i, (_, found) in own.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    able = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:len(able) * 25 // 100]):
        rows[i][3] = rank + 1
    return {i: tuple(r) for i, r in rows.items()}


def test_drawn_documents_match_a_plain_draw(spark):
    texts = dict(enumerate(ODD + [prose(i, 10 + i) for i in range(90)]))
    target = [prose(1000, 50), None, "", texts[70]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()] + [(None, prose(5, 40), 1, "x")], "doc_id long, text string, n_words int, buckets string")
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, item_id int")
    # The row without an id counts as part of the corpus, so the plain version has it too.
    plain = plain_draw(texts | {-1: prose(5, 40)}, target)
    got = {r.doc_id: tuple(r)[1:] for r in resample.resample(docs.repartition(4), wanted).collect()}
    assert got.pop(None)[2:] == (None, None)
    able = [i for i in plain if i >= 0 and features(texts[i])[0] >= 20]
    order = sorted(able, key=lambda i: (-plain[i][2], i))[:len(able) * 25 // 100]
    assert {i: r[:3] for i, r in got.items()} == {i: r[:3] for i, r in plain.items() if i >= 0}
    assert {i: r[3] for i, r in got.items() if r[3]} == {i: n + 1 for n, i in enumerate(order)}


def test_repeated_and_no_documents(spark):
    rows = [(7, prose(1, 30))] * 9 + [(8, prose(2, 30))] * 3
    got = resample.resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "text string")).collect()
    assert len(got) == 12 and sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert resample.resample(none, none).count() == outliers.reject_outliers(none).count() == 0


@pytest.mark.parametrize("n", [1, 5, 77, 200])
def test_bisection_finds_the_nth_smallest(spark, n):
    r = random.Random(n)
    values = [r.choice([r.randint(-2**62, 2**62), r.randint(-5, 5)]) for _ in range(200)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert resample.nth_smallest(rows, "v", n) == sorted(values)[n - 1]
    assert [x.v for x in first_rows(rows.repartition(40), n, "v").collect()] == sorted(values)[:n]


def plain_statistics(text):
    words = re.findall(f"[^{SPACE}]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(f"[^{SPACE}]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = Counter(runs)
    repeated = {i + k for i, x in enumerate(runs) if many[x] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_a_plain_count(spark):
    r = random.Random(2)
    texts = ODD + ["".join(r.choice("ab é\n#|\t ") for _ in range(r.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words int")
    got = {x.doc_id: x for x in outliers.reject_outliers(docs).collect()}
    for i, text in enumerate(texts):
        want = plain_statistics(text)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_distance_is_that_of_mahalanobis(spark):
    r = np.random.default_rng(0)
    spread = np.cov(r.normal(size=(3, 9)))
    x, m = r.normal(size=3), r.normal(size=3)
    row = {name: float(v) for name, v in zip("abc", x)} | {f"m_{name}": float(v) for name, v in zip("abc", m)}
    row |= {f"c_{a}_{b}": float(spread[i, j]) for i, a in enumerate("abc") for j, b in enumerate("abc") if j >= i}
    distance, log_det = outliers.squared_distance(list("abc"))
    got = spark.createDataFrame([row]).select(distance.alias("d"), log_det.alias("l")).first()
    assert np.allclose([got.d, got.l], [(x - m) @ np.linalg.inv(spread) @ (x - m), np.log(np.linalg.det(spread))])


def test_estimates_withstand_a_third_of_outliers_that_agree(spark):
    r = np.random.default_rng(1)
    good = r.multivariate_normal([1, 2], [[1, 0.6], [0.6, 1]], 1200)
    bad = r.normal([9, -7], 0.1, (350, 2))
    rows = [("p", *map(float, v)) for v in [*good, *bad]] + [("q", 1.0, 1.0)] * 5
    found = {x.peers: x for x in outliers.peer_estimates(spark.createDataFrame(rows, "peers string, a double, b double"), {"a": 0.01, "b": 0.01}, widen=1.6).collect()}
    p = found["p"]
    assert np.allclose([p.m_a, p.m_b], [1, 2], atol=0.15) and 0.6 < p.c_a_a < 1.5 and 0.3 < p.c_a_b < 1.0
    assert (found["q"].m_a, found["q"].c_a_b) == (1.0, 0.0) and found["q"].c_a_a == pytest.approx(1e-4)


def test_junk_among_prose_is_rejected(spark):
    rows = [(i, prose(i, 60 + i % 200), "en", "s" if i % 3 else None) for i in range(900)]
    rows += [(1000 + i, prose(i, 90).replace(" ", "$$$ "), "en", "s") for i in range(90)]
    rows += [(2000, prose(1, 90).replace(" ", "$$$ "), "fr", "s"), (2001, prose(1, 90), None, None)]
    got = {x.doc_id: x for x in outliers.reject_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(got[i].kept for i in range(900)) >= 898
    assert not any(got[1000 + i].kept for i in range(90))
    assert got[2000].kept and got[2000].distance is None and got[2001].kept  # too few to compare with
