"""Draw documents that resemble a target text collection, by importance resampling.

Words and runs of words are hashed into buckets by CRC-32.  A bucket's gain
tells how much more frequent it is in the target than in the documents; the
mean gain of a document, plus fixed noise, is its score, and the highest scores
are drawn.  The noise turns the ranking into a random draw without replacement.

The checksums of many features are found together: features of equal length
form the rows of a matrix, and each step takes in one column.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.common import map_batches, numbered, saved, with_row
from tickvault.session import ship_package
from tickvault.sinks.files import with_row_index
from tickvault.sources.tables import read_table

BUCKETS = 10_000
#: A feature has up to this many consecutive words.
RUN_WORDS = 1
SEED = 2024
#: Documents with fewer words are not drawn; of the others, this share is.
LEAST_WORDS, DRAWN_PERCENT = 20, 10
#: Texts that are cut into features together, and features whose buckets a task remembers.
CHUNK_ROWS, REMEMBERED = 500, 500_000
#: ASCII letters in lower case, digits and all other characters stay; the rest of ASCII separates words.
_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32 (reflected, polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def checksums(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of each feature, found column by column for all features of one length."""
    places = defaultdict(list)
    for i, feature in enumerate(features):
        places[len(feature)].append(i)
    found = np.zeros(len(features), np.uint32)
    for length, own in places.items():
        matrix = np.frombuffer(b"".join([features[i] for i in own]), np.uint8).reshape(len(own), length)
        crc = np.full(len(own), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[own] = ~crc
    return found


class Bucketing:
    """Finds the buckets of all features of texts; known features are looked up."""

    def __init__(self, run_words: int, buckets: int):
        self.run_words, self.buckets, self.known = run_words, buckets, {}

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The buckets of all features, text after text, and the numbers of features and of words of each text."""
        parts = [self._some(texts[i:i + CHUNK_ROWS]) for i in range(0, len(texts), CHUNK_ROWS)]
        return tuple(map(np.concatenate, zip(*parts)))

    def _some(self, texts: list[str | None]) -> tuple[np.ndarray, list[int], list[int]]:
        features, n_features, n_words = [], [], []
        for text in texts:
            words = (text or "").encode().translate(_KEPT).split()
            before = len(features)
            features += words
            for n in range(2, self.run_words + 1):
                features += map(b" ".join, zip(*(words[i:] for i in range(n))))
            n_features.append(len(features) - before)
            n_words.append(len(words))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(features).difference(self.known))
        self.known.update(zip(new, (checksums(new) % self.buckets).tolist()))
        return np.fromiter(map(self.known.__getitem__, features), np.int32, len(features)), n_features, n_words


def bucket_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of a table's texts fall into each bucket; a task sends one row for each bucket."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucketing, total = Bucketing(run_words, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(bucketing(batch["text"].to_pylist())[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's share in the target and in the source, rounded down."""
    size, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, always the same for an id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(rows: DataFrame, gain: np.ndarray, run_words: int = RUN_WORDS, seed: int = SEED) -> DataFrame:
    """``n_words``, ``n_features``, ``weight`` and ``score`` of each (_row, doc_id, text) row."""
    bucketing: list[Bucketing] = []  # made once in each worker

    def run(batch: pa.RecordBatch) -> dict:
        if not bucketing:
            bucketing.append(Bucketing(run_words, len(gain)))
        found, counts, words = bucketing[0](batch["text"].to_pylist())
        ends = np.cumsum(counts)
        sums = np.append(0, np.cumsum(gain[found]))
        weight = (sums[ends] - sums[ends - counts]) // np.maximum(counts, 1)
        return {"_row": batch["_row"], "doc_id": batch["doc_id"], "n_words": words, "n_features": counts, "weight": weight,
                "score": weight + np.array([noise(i, seed) for i in batch["doc_id"].to_pylist()], np.int64)}

    return map_batches(rows, run, "_row long, doc_id long, n_words long, n_features long, weight long, score long")


def ranked(scores: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Saved ``scored`` rows with their ``rank``, from 1 for the highest score; null for rows that are not drawn.

    Ties go to the smaller id, null last.  Scores are whole thousandths, so a
    count of each value shows the least score that can be drawn.  Only rows from
    there on are put in order, in ranges.
    """
    allowed = F.col("n_words") >= least_words
    counts = saved(scores.where(allowed).groupBy("score").agg(F.count("*").alias("n")), "score-counts")
    drawn = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    least = counts.select("score", above.alias("above")).where(F.col("above") < drawn).agg(F.min("score")).first()[0]
    near = F.lit(False) if least is None else allowed & (F.col("score") >= least)
    order = ["below", "no_id", "doc_id", "_row"]
    tops = scores.where(near).withColumns({"below": -F.col("score"), "no_id": F.col("doc_id").isNull()})
    rank = F.when(F.col("index") < drawn, F.col("index") + 1)
    return scores.where(~near).withColumn("rank", F.lit(None).cast("long")).unionByName(
        with_row_index(tops, order).withColumn("rank", rank).drop("index", "below", "no_id"))


def importance(rows: DataFrame, target: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS,
               percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Score and rank (_row, doc_id, text) rows by how much they resemble the texts of ``target``.

    Null and empty texts have no features and the weight 0.  Repeated rows count
    as often as they stand.  An empty target gives gains that only tell rare
    buckets from frequent ones.
    """
    gain = gains(bucket_counts(rows, run_words, buckets), bucket_counts(target, run_words, buckets))
    return ranked(saved(scored(rows, gain, run_words, seed), "importance"), percent, least_words)


def resampled(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn rows of a table with all their columns; ``settings`` are those of ``importance``."""
    rows = numbered(docs)
    found = importance(rows.select("_row", "doc.doc_id", "doc.text"), target, **settings)
    return rows.join(saved(found.where("rank is not null").select("_row"), "drawn-rows"), "_row", "left_semi").select("doc.*")


def benchmark_resampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its resemblance to the benchmark texts and its rank in the draw."""
    docs = with_row(read_table(spark, base_dir, "documents"), "doc_id", "text")
    return importance(docs, read_table(spark, base_dir, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
