"""Importance resampling against a version that hashes every feature by itself."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from skyledger.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = ["Storm warning: heavy rain, heavy rain and wind over the coast tonight", None, "", " .,- ", "ÉTÉ d'été 雨 雨 雨", "x" * 5000,
         "the cat sat on the mat while the dog slept", "the cat sat on the mat while the dog slept", "rain " * 300, "a\x00b\tC\n1"]
TARGET = ["heavy rain and wind", "rain over the coast", None]


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % importance.BUCKETS for r in runs]


@pytest.mark.parametrize("at_once", [1, 3, 500_000])
def test_features_in_bulk(monkeypatch, at_once):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", at_once)
    words = importance.cut_words([t.encode() if t is not None else None for t in TEXTS])
    found = Counter(pair for owner, bucket in importance.feature_buckets(words) for pair in zip(owner.tolist(), bucket.tolist()))
    assert found == Counter((i, b) for i, t in enumerate(TEXTS) for b in features(t)[1])


def test_drawn_documents(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", "y") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Score string, weight string").repartition(5)
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in TARGET], "text string"), percent=30, least_words=5)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    have = {i: features(t) for i, t, *_ in rows}
    s, t = (Counter(b for f in group for b in f) for group in ([f for _, f in have.values()], [features(x)[1] for x in TARGET]))
    size, most = s.total() + importance.BUCKETS, t.total() + importance.BUCKETS

    def score(i):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * most))) for b in have[i][1])
        noise = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        return weight, weight + math.floor(-1000 * math.log(-math.log(noise)))

    best = sorted((i for i in have if have[i][0] >= 5), key=lambda i: (-score(i)[1], i))
    ranks = {i: n + 1 for n, i in enumerate(best[:len(best) * 30 // 100])}
    assert {tuple(r) for r in found.collect()} == {(i, n, len(f), *score(i), ranks.get(i)) for i, (n, f) in have.items()}
    assert len(ranks) > 5


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert importance.resample(none, none).count() == 0
    some = spark.createDataFrame([(None, "rain " * 30), (1, None)], none.schema)
    assert {(r.doc_id, r.weight, r["rank"]) for r in importance.resample(some, none, percent=100).where("doc_id = 1").collect()} == {(1, 0, None)}
