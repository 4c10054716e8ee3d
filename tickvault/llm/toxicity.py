"""Toxic passages, found as maximal scoring segments of token log-odds.

A word scores the logarithm of how much likelier it is in toxic documents than
in others.  A passage that scores more than chance would give in a text of
that length is toxic; the documents' scores follow from the same extreme-value
calibration.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import SPACE, map_batches, numbered, saved, with_row, without
from tickvault.sources.tables import read_table

#: Labelled documents of each class that the model is fitted on, at most (the lowest id hashes).
FIT_DOCUMENTS = 10_000
#: A token is a word of any length or its first letters: insults share stems with many endings.
STEMS = (4, 5, 6)
#: Size of the prior, as a share of each class, and standard errors from zero that a token needs.
PRIOR_SHARE, LEAST_Z = 0.1, 3.0
#: Documents that score at least this much are toxic.
TOXIC = 0.7
_TRIM = ".,;:!?\"'()[]{}*#%&$<>|-_"


def fit(texts: DataFrame) -> dict[str, float]:
    """Token scores from (text, toxic) rows; the key "" holds the score of all other words.

    The log-odds of a token have a Dirichlet prior in proportion to its share
    of both classes together.  Only tokens that clearly lean to toxic documents
    are kept, which also bounds the model.
    """
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), SPACE))).alias("word"))
    word = F.btrim("word", F.lit(_TRIM))
    tokens = F.array_distinct(F.array(word, *(F.substring(word, 1, n) for n in STEMS)))
    counts = (words.where(word != "").select("toxic", F.explode(tokens).alias("token"))
              .groupBy("token").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")))
    counts = saved(counts, "token-counts")
    all_a, all_b = (float(x or 0) for x in counts.agg(F.sum("a"), F.sum("b")).first())
    if not all_a or not all_b:
        return {"": 0.0}
    common = PRIOR_SHARE * (F.col("a") + F.col("b")) / (all_a + all_b)
    a, b = F.col("a") + common * all_a, F.col("b") + common * all_b
    grown = 1 + PRIOR_SHARE
    odds = F.log(a / (all_a * grown - a)) - F.log(b / (all_b * grown - b))
    found = (counts.select("token", "a", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"))
             .where((F.col("z") >= LEAST_Z) & (F.col("odds") >= math.log(10))).collect())
    share = min(0.5, sum(r["a"] for r in found if len(r["token"]) <= STEMS[0]) / all_a)
    return {r["token"]: r["odds"] for r in found} | {"": math.log(1 - share) if share else 0.0}


def segments(scores: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (first word, last word, score).

    ``scores`` has the positions and scores of the words that score above zero;
    every word between them scores ``other``, which is not above zero.  One
    pass keeps the disjoint segments that no longer one outscores.  Each knows
    the nearest earlier one with a lower sum before it, so a search skips all
    between, and the time grows with the number of scores.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum up to the last, nearest lower one
    total, at = 0.0, 0
    for position, score in scores:
        before = total + other * (position - at)
        total, at = before + score, position + 1
        first, start = position, before
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= start:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= total:
                kept.append((first, position, start, total, j))
                break
            first, start = kept[j][0], kept[j][2]
            del kept[j:]
    return [(first, last, upto - start) for first, last, start, upto, _ in kept]


class Scorer:
    """Scores texts with the tokens of ``fit``."""

    #: Words whose scores are remembered; then the memory starts afresh.
    REMEMBERED = 500_000

    def __init__(self, model: dict[str, float]):
        self.model, self.other = model, min(0.0, model[""])
        self.known: dict[str, float] = {}

    def word(self, word: str) -> float:
        """The score of a word's longest known form; 0 if it has none."""
        bare = word.lower().strip(_TRIM)
        forms = (bare, *(bare[:n] for n in reversed(STEMS)))
        return next((self.model[f] for f in forms if f and f in self.model), 0.0)

    def passages(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score and its significant passages as (first word, last word, chance).

        By the extreme-value law for log-odds scores, chance gives a segment of
        score s in a text of n words with probability 1 - exp(-n exp(-s)).
        """
        words = (text or "").split()
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        known, scores = self.known, []
        for i, w in enumerate(words):
            score = known.get(w)
            if score is None:
                score = known[w] = self.word(w)
            if score:
                scores.append((i, score))
        chances = [(a, b, -math.expm1(-len(words) * math.exp(-s))) for a, b, s in segments(scores, self.other)]
        return 1.0 - math.prod(c for _, _, c in chances), [c for c in chances if c[2] <= 1 - TOXIC]


def fit_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the labelled documents to learn from, up to ``FIT_DOCUMENTS`` of each class."""
    usable = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic").distinct()
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [usable.where(F.col("toxic") == c).orderBy(*order).limit(FIT_DOCUMENTS) for c in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")


def held_out() -> Column:
    """Whether a document is kept from the fit, to measure the scores on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The scores of a table's documents; see ``scored``."""
    return scored(with_row(docs, "doc_id", "text"), labels)


def scored(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, ``score`` (0 to 1) and ``passages`` of each (_row, doc_id, text) row.

    Null and empty texts score 0.  Without labels of both classes every
    document scores 0.  Labels that are neither 0 nor 1 are not used.
    """
    model = fit(fit_rows(rows, labels))
    scorer = Scorer(model)

    def run(batch: pa.RecordBatch) -> dict:
        found = [scorer.passages(t) for t in batch["text"].to_pylist()]
        return {"_row": batch["_row"], "doc_id": batch["doc_id"], "score": np.array([f[0] for f in found]),
                "passages": [[{"first_word": a, "last_word": b, "chance": c} for a, b, c in f[1]] for f in found]}

    return map_batches(rows, run,
                       "_row long, doc_id long, score double, "
                       "passages array<struct<first_word: int, last_word: int, chance: double>>")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of a table that are not toxic; columns stay as they are, whatever their names."""
    rows = numbered(docs)
    found = scored(rows.select("_row", "doc.doc_id", "doc.text"), labels)
    return without(rows, saved(found.where(F.col("score") >= TOXIC).select("_row"), "toxic-rows"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its toxicity score, the verdict and its toxic passages."""
    scores = score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")
