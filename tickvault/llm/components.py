"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """Union-find by repeated contraction: (a, b) links to (node, root) rows.

    In each round every node joins the neighbour with the lowest random
    priority, if that is lower than its own.  The links are then rewritten to
    the chosen nodes; those inside one node vanish.  A constant share of the
    nodes disappears each round whatever the shape of the graph, so chains and
    stars alike end after a number of rounds logarithmic in their size.  Each
    round is saved.  Nodes of one component share one ``root``, which is some
    node of it; null nodes and links of a node to itself are ignored.
    """
    links = links.select("a", "b").where("a <> b")
    steps: list[DataFrame] = []
    while True:
        links = saved(links, "links")
        if links.isEmpty():
            break
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), F.col(c)), F.col(c).alias("node"))
        both = links.select("a", rank("b").alias("other")).union(links.select("b", rank("a")))
        step = saved(
            both.groupBy(F.col("a").alias("node")).agg(F.min("other").alias("other"))
            .select("node", F.least(rank("node"), F.col("other")).getField("node").alias("root")), "roots")
        steps.append(step)
        links = (links.join(step.toDF("a", "ra"), "a").join(step.toDF("b", "rb"), "b")
                 .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                 .where("a <> b").distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps.pop()
    while steps:
        later = found.toDF("root", "last")
        found = (steps.pop().join(later, "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return found
