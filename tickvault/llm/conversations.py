"""Turns of conversations in their order, spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers of a conversation that stay in one task; a longer one continues in the next piece.
PIECE_TURNS = 10_000


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, piece, role, text), where the turns of a conversation follow each other from partition to partition.

    Turns without a number come first; equal numbers are ordered by role and
    text.  Null roles and texts become empty.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    return (turns.select("conv_id", F.floor(F.coalesce("turn", F.lit(0)) / PIECE_TURNS).cast("long").alias("piece"), "turn",
                         text("role"), text("text"))
            .repartitionByRange("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "turn", "role", "text").drop("turn"))
