"""Repeated substrings and similar lines against plain versions, on made-up texts."""

import collections
import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa

from tickvault.llm import substring_dedup


def letters(rng, n):
    return "".join(rng.choice("abcdefgh é") for _ in range(n))


def stored(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_repeated_substrings(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    passage = letters(rng, 700)
    made = [(i, letters(rng, rng.randint(0, 500))) for i in range(20)]
    made += [(100 + i, letters(rng, 40) + passage[rng.randint(0, 300):rng.randint(350, 700)] + letters(rng, 90)) for i in range(25)]
    made += [(200, passage[:199]), (201, passage[:150] + "#" + passage[151:420]), (202, "xy" * 400), (203, "z" * 201),
             (204, "q" * 200), (205, None), (206, ""), (207, letters(rng, 300)), (None, made[3][1] * 2), (207, passage)]
    count = collections.Counter(
        (t or "").encode()[i:i + 200] for _, t in made for i in range(len((t or "").encode()) - 199))
    want = []
    for i, text in made:
        data = (text or "").encode()
        gone = {b for s in range(len(data) - 199) if count[data[s:s + 200]] > 1 for b in range(s, s + 200)}
        rest = bytes(c for b, c in enumerate(data) if b not in gone)
        want.append((str(i), len(data), len(gone), sum(b - 1 not in gone for b in gone), hashlib.sha256(rest).hexdigest()))
    path = stored(spark, tmp_path, made)
    for regions in (20_000, 2):  # the second makes nearly every bucket a crowded one
        monkeypatch.setattr(substring_dedup, "TASK_REGIONS", regions)
        got = substring_dedup.repeated_substrings(spark, path).collect()
        assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)


def test_refined_buckets_hold_equal_bytes():
    rng = random.Random(4)
    shared = [letters(rng, rng.randint(150, 300)) for _ in range(12)]
    regions = [(letters(rng, rng.randint(0, 90)) + rng.choice(shared) + letters(rng, rng.randint(0, 90))).encode() for _ in range(150)]
    regions += [b"", b"short", b"z" * 210, regions[0][:-1], regions[1][1:]]
    count = collections.Counter(r[i:i + 200] for r in regions for i in range(len(r) - 199))
    sizes = np.array([len(r) for r in regions])
    ends = np.cumsum(sizes)
    want = [end - size + i for r, size, end in zip(regions, sizes, ends) for i in range(len(r) - 199) if count[r[i:i + 200]] > 1]
    left = np.repeat(ends, sizes) - np.arange(ends[-1])
    assert want and substring_dedup.repeated_starts(np.frombuffer(b"".join(regions), np.uint8), left).tolist() == want
    assert not len(substring_dedup.repeated_starts(np.zeros(0, np.uint8), np.zeros(0, int)))


def test_buckets_refined_apart_or_together_give_the_same_spans(monkeypatch):
    rng = random.Random(5)
    shared = [letters(rng, 230) for _ in range(10)]
    rows = [(i, i * 3, g, (letters(rng, i % 50) + shared[g] + letters(rng, i % 7)).encode()) for i, g in enumerate(rng.choices(range(9), k=80))]
    rows.append((80, 5, 9, shared[9].encode()))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["_row", "first", "gram", "bytes"])
    found = []
    for together in (1, 3_000, 1 << 20):
        monkeypatch.setattr(substring_dedup, "REFINED_BYTES", together)
        found.append(sorted(tuple(r.values()) for b in substring_dedup._repeats([batch]) for r in b.to_pylist()))
    assert found[0] == found[1] == found[2] and {r[0] for r in found[0]} == set(range(80))


def shingle_set(line):
    return {line[i:i + 5] for i in range(max(1, len(line) - 4))}
