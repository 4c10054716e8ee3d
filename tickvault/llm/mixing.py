"""Mix sources to target weights with hash-threshold histograms.

Every document has a fixed hash.  A source's budget is met by taking the
documents whose hash lies below a threshold.  The threshold is found without
sorting: words are summed by source and hash range, the range in which the
budget runs out is cut into finer ranges, and only its documents are summed
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.common import n_words, numbered, saved, sized
from tickvault.sources.tables import read_table

#: A document is used at most this many times.
MOST_REPEATS = 3
WEIGHTS = (5, 2, 1)
#: Bits of the hash that each histogram resolves, and the number of histograms.
LEVEL_BITS, LEVELS = 12, 5


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Share all words among the sources by weight, within ``MOST_REPEATS`` times each source's size.

    ``sizes`` has one row per source (source, source_size).  Weights repeat in
    code-point order of the names, null last.  What a full source cannot take
    goes to the others by weight: each gets the smaller of its limit and
    ``level * weight`` for one common level, which the sources in the order of
    limit / weight determine.  These windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy(F.lit(0))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    listed = (sizes.withColumn("number", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 (F.col("number") % len(weights) + 1).cast("int")).cast("double"))
              .withColumn("limit", MOST_REPEATS * F.col("source_size").cast("double")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = listed.withColumn("level", left / open_weight)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(everything)
    return levels.withColumn("common", level.getField("level")).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target"))


def _range(level: int) -> Column:
    """The hash's range at a level: its leading bits."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * (level + 1))


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): the ranges below ``threshold`` hold each source's budget.

    ``rows`` has source, size and hash; ``budgets`` has source and budget.  The
    last histogram resolves ``LEVEL_BITS * LEVELS`` bits, so at most the
    documents of one such range separate the result from the budget.
    """
    open_ranges = budgets.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("edge"), "budget")
    for level in range(LEVELS):
        inside = rows.join(open_ranges, F.col("source").eqNullSafe(F.col("of")))
        if level:
            inside = inside.where(_range(level - 1) == F.col("edge"))
        sums = (inside.groupBy("source", "budget", _range(level).alias("edge")).agg(F.sum("size").alias("words"))
                .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("edge"))))
        found = F.min(F.struct("edge", (F.col("budget") - F.col("upto") + F.col("words")).alias("budget")))
        open_ranges = saved(sums.where("upto > budget").groupBy(F.col("source").alias("of")).agg(found.alias("found"))
                            .select("of", "found.*"), "thresholds")
    return open_ranges.select(F.col("of").alias("source"), F.col("edge").alias("threshold"))


def told_apart(rows: DataFrame) -> DataFrame:
    """Saved rows with a hash of its own for each of those that share one."""
    shared = saved(rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash", F.lit(True).alias("shared")),
                   "repeated-rows")
    if shared.isEmpty():
        return rows
    own = F.when(F.col("shared"), F.xxhash64("hash", "_row")).otherwise(F.col("hash"))
    return saved(rows.join(sized(shared), "hash", "left").withColumn("hash", own).drop("shared"), "document-sizes")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix uses each row of a table; see ``planned_uses``."""
    return planned_uses(numbered(docs).select("_row", "doc.doc_id", "doc.source", "doc.text"), weights)


def planned_uses(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix uses each (_row, doc_id, source, text) row.

    A target of 2.4 times a source's size uses each of its documents twice and
    a hashed 40 % of its words once more.  Returns ``_row``, ``doc_id``,
    ``size`` (words; 0 for a null text), ``source_size``, ``target`` and
    ``uses`` (0 to ``MOST_REPEATS``).  A null source is a source of its own.
    The hash covers id and text, and for repeated rows their number too, so that
    these are used one by one; reruns agree.
    """
    rows = saved(rows.select(
        "_row", "doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("hash")),
        "document-sizes")
    rows = told_apart(rows)
    targets = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    edges = hash_thresholds(rows, plan.select("source", "budget"))
    plan = saved(plan.join(edges.toDF("of", "threshold"), F.col("source").eqNullSafe(F.col("of")), "left")
                 .select(F.col("source").alias("of"), "source_size", "target", "whole", "threshold"), "mixing-plan")
    once_more = F.coalesce((F.col("size") > 0) & (_range(LEVELS - 1) < F.col("threshold")), F.lit(False)).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "_row", "doc_id", "size", "source_size", "target", (F.col("whole") + once_more).alias("uses"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of a table as the mix uses them: left out, once, or repeated; columns stay as they are.

    A document without words is kept once: it takes nothing from any budget.
    """
    rows = numbered(docs)
    uses = planned_uses(rows.select("_row", "doc.doc_id", "doc.source", "doc.text")).select(
        "_row", F.when(F.col("size") == 0, 1).otherwise(F.col("uses")).cast("int").alias("uses"))
    return (rows.join(sized(saved(uses.where("uses <> 1"), "uses")), "_row", "left")
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.coalesce("uses", F.lit(1))))).select("doc.*"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    return mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("uses") * F.col("size")).cast("long").alias("taken"))
