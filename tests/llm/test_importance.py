"""Importance resampling against a plain version of its rule."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from tickvault.llm import importance


def features(text, most):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]


def plain(docs, target, most=1, percent=10):
    found = [(i, *features(t, most)) for i, t in docs]
    s = collections.Counter(b for _, _, f in found for b in f)
    t = collections.Counter(b for _, text in target for b in features(text, most)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)}
    out = {}
    for i, n, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in out if out[i][0] >= 20), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(order[:percent * len(order) // 100]):
        out[i][4] = rank + 1
    return {i: tuple(v[1:]) for i, v in out.items()}


@pytest.fixture(scope="module")
def tables():
    """Made-up texts; some documents share the target's words, some are odd."""
    rng = random.Random(1)
    common = [a + b for a in ("ba", "DO", "ké", "li") for b in ("ne", "rt", "'s", "-x", "9")]
    rare = ["quark", "gluon", "boson", "Σpin"]
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(common + rare * (i % 3), rng.randint(0, 90))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "\x00/:`{\x7f"), (1003, "w" * 5000), (1004, "日本語 " * 30)]
    docs += [(2000 + i, "the same text again " * 6) for i in range(40)]
    return docs, [(i, text(common + rare * 9, 60)) for i in range(20)] + [(99, None)]


@pytest.mark.parametrize("run_words", [1, 3])
def test_ranks_equal_the_plain_rule(spark, tables, run_words):
    docs, target = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = importance.with_row(frame, "doc_id", "text")
    got = importance.importance(rows, spark.createDataFrame(target, "item_id long, text string"), run_words=run_words, buckets=500)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == plain(docs, target, run_words)


def test_drawn_documents_keep_their_columns(spark, tables):
    docs, target = tables
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, _row string")
    got = importance.resampled(frame, spark.createDataFrame(target, "item_id long, text string"), buckets=500, percent=25)
    assert got.columns == frame.columns
    assert {r.doc_id for r in got.collect()} == {i for i, v in plain(docs, target, percent=25).items() if v[3]}


def test_checksums_of_all_lengths():
    rng = random.Random(2)
    features = [rng.randbytes(n) for n in range(1, 70) for _ in range(3)] + [b""]
    assert importance.checksums(features).tolist() == [zlib.crc32(f) for f in features]


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.importance(importance.with_row(none, "doc_id", "text"), none).count() == 0
    odd = spark.createDataFrame([(None, "a " * 30), (None, None), (5, "a " * 30), (5, "a " * 30)], "doc_id long, text string")
    got = importance.importance(importance.with_row(odd, "doc_id", "text"), none, percent=100).collect()
    assert sorted((str(r.doc_id), r.n_features, r["rank"] is not None) for r in got) == [
        ("5", 30, True), ("5", 30, True), ("None", 0, False), ("None", 30, True)]
