"""Quality rules for documents and for the hosts they come from.

Each document is held against its own rules.  A host's failure rate is then
shrunk towards the rate of all hosts with a beta prior fitted to the hosts, so
that a host with few documents is not judged by chance, and the documents of a
host that fails are dropped with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import map_batches, saved, with_row
from tickvault.sources.tables import read_table

MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
#: A host fails if more than this share of its documents fails, by two standard errors of the shrunk rate.
MOST_HOST_FAILURES = 0.5
SYMBOLS = "#*$%&|<>"

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F], np.uint64)
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list) -> int:
    """Words that lie in a window of ``WINDOW`` words found more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.uint64)
    if len(numbers) == len(words):
        return 0
    ids ^= ids << np.uint64(29)
    windows = np.zeros(n, np.uint64)
    for i, factor in enumerate(_FACTORS):
        windows += ids[i:i + n] * factor
        windows ^= windows >> np.uint64(31)
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[WINDOW:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a whole text; null has none."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = len(text or "") - sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    return (len(words), chars, sum(data.count(s.encode()) for s in SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words))


def _measured(batch: pa.RecordBatch) -> dict:
    found = [measure(t) for t in batch["text"].to_pylist()]
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return {"_row": batch["_row"], "doc_id": batch["doc_id"], "source": batch["source"],
            **dict(zip(names, map(list, zip(*found))))}


def host_verdicts(rows: DataFrame) -> DataFrame:
    """(host, failure_rate, host_failed) from rows with ``source`` and ``base_failed``.

    The prior's mean and strength follow from the mean and the variance of the
    hosts' rates (method of moments).  If the hosts differ no more than chance
    allows, the prior outweighs every host and all get the common rate.
    """
    hosts = rows.groupBy(F.col("source").alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    hosts = saved(hosts, "hosts")
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("failed") / F.sum("n"), F.sum(F.col("n") * rate * rate) / F.sum("n"),
                      F.count("*") / F.sum("n")).first()
    mean, square, per_document = (x or 0.0 for x in total)
    # variance of the observed rates, less what sampling n documents of a host adds
    chance = mean * (1 - mean)
    spread = max((square - mean * mean) - chance * per_document, chance * 1e-6, 1e-12)
    strength = max(chance / spread - 1, 0.0)
    shrunk = (F.col("failed") + strength * mean) / (F.col("n") + strength)
    error = F.sqrt(shrunk * (1 - shrunk) / (F.col("n") + strength + 1))
    return hosts.select("host", shrunk.alias("failure_rate"),
                        (shrunk - 2 * error > MOST_HOST_FAILURES).alias("host_failed"))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each row of a stored table.

    A document is kept if it passes its own rules and its host passes.  A null
    or empty text has no words and fails; a null ``source`` is a host of its own.
    """
    rows = map_batches(with_row(docs, "doc_id", "source", "text"), _measured,
                       "_row long, doc_id long, source string, " + MEASURES)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = saved(rows.withColumn("base_failed", failed), "document-measures")
    hosts = saved(host_verdicts(rows), "host-verdicts")
    return (rows.join(hosts, F.col("source").eqNullSafe(F.col("host")))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")).drop("host"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its measures, its own verdict and the one that includes its host's."""
    return judge(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failure_rate")
