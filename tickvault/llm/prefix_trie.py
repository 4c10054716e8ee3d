"""The trie of conversation openings: which turns many conversations share, and what sharing them saves.

Every distinct opening of a conversation is a node, known by a digest of its
turns.  Conversations are dealt to shards.  A shard gives each of its nodes a
slot by a minimal perfect hash, puts the nodes' own values into flat arrays and
adds them up from the deepest nodes to the root.  Each node's own value is
present in one shard only, so the sums of all shards add up to the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import map_batches, saved
from tickvault.llm.conversations import in_order
from tickvault.llm.exact_dedup import build_hash, find_slots
from tickvault.session import ship_package
from tickvault.sources.tables import read_table

#: Turns in a shard, on average, and levels of the trie that are added up together.
SHARD_TURNS, LEVELS = 100_000, 10_000
#: Ids whose lists are joined in one row.
LIST_BITS = 16
#: An opening is a polynomial of its turns' hashes, so that openings of pieces combine into longer ones.
_PRIME = 2**127 - 1
_BASE = int.from_bytes(hashlib.sha256(b"turn").digest()[:15])


def _digest(depth: int, value: int) -> bytes:
    return hashlib.sha256(b"%d:%d" % (depth, value)).digest()


ROOT = _digest(0, 0)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn's place and polynomial, and the one before it, counted from where the partition begins."""
    part, conv, at, value = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        rows = []
        for c, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
            if c != conv:
                conv, at, value = c, 0, 0
            before, data = value, text.encode()
            turn = hashlib.blake2b(b"%d:%b%b" % (len(role), role.encode(), data), digest_size=15).digest()
            at, value = at + 1, (value * _BASE + int.from_bytes(turn)) % _PRIME
            rows.append((part, c, at, before.to_bytes(16), value.to_bytes(16), len(data)))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)] or [pa.array([])] * 6,
                                         names=["part", "conv_id", "at", "before", "value", "n_bytes"])


def _carries(borders: list) -> dict[int, tuple[int, int, int]]:
    """By partition: the conversation that began in an earlier one, with its place and polynomial so far."""
    found, conv, at, value = {}, None, 0, 0
    for b in borders:
        if b["first"] != conv:
            at = value = 0
        elif at:
            found[b["part"]] = (conv, at, value)
        if b["last"] != b["first"]:
            at = value = 0
        conv, at, value = b["last"], at + b["end"]["at"], (value * pow(_BASE, b["end"]["at"], _PRIME)
                                                           + int.from_bytes(b["end"]["value"])) % _PRIME
    return found


def openings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, digest, parent, n_bytes) of every turn: the digests of the opening that ends there and of the one before."""
    ship_package(turns.sparkSession)
    chained = saved(in_order(turns.where("conv_id is not null")).mapInArrow(
        _chained, "part long, conv_id long, at long, before binary, value binary, n_bytes long"), "chained-turns")
    # one row for each partition
    borders = chained.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"), F.max_by(
        F.struct("at", "value"), F.struct("conv_id", "at")).alias("end")).orderBy("part").collect()
    carries = _carries(borders)

    def run(batch: pa.RecordBatch) -> dict:
        out = {"depth": [], "digest": [], "parent": []}
        for part, conv, at, before, value in zip(*(batch[c].to_pylist() for c in ("part", "conv_id", "at", "before", "value"))):
            before, value = int.from_bytes(before), int.from_bytes(value)
            carried = carries.get(part)
            if carried and carried[0] == conv:
                shifted = carried[2] * pow(_BASE, at - 1, _PRIME)
                before, value, at = (before + shifted) % _PRIME, (value + shifted * _BASE) % _PRIME, at + carried[1]
            out["depth"].append(at)
            out["digest"].append(_digest(at, value))
            out["parent"].append(_digest(at - 1, before))
        return {"conv_id": batch["conv_id"], "n_bytes": batch["n_bytes"], **out}

    return map_batches(chained, run, "conv_id long, depth long, digest binary, parent binary, n_bytes long")


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _accumulate(nodes: pa.Table, values: pa.Table) -> pa.Table:
    """What a shard's values add to each of its nodes: the value goes to the node and to all above it."""
    keys = _words(nodes["digest"])
    sizes, bits, slots = build_hash(keys)
    table = np.empty_like(keys)
    table[slots] = keys

    def slots_of(wanted: np.ndarray) -> np.ndarray:
        """The slots that hold exactly these digests; -1 for digests of other shards or levels."""
        found = find_slots(wanted, sizes, bits)
        return np.where((found >= 0) & (table[found] == wanted).all(axis=1), found, -1)

    parents, totals = slots_of(_words(nodes["parent"])), np.zeros((len(keys), 2), np.int64)
    if values.num_rows:
        np.add.at(totals, slots_of(_words(values["digest"])), np.column_stack([values["n_leaves"], values["saved"]]))
    depth = nodes["depth"].to_numpy()
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parents[level] >= 0]
        np.add.at(totals, parents[level], totals[slots[level]])
    return pa.table({"digest": nodes["digest"].cast(pa.binary()), "n_leaves": totals[slots, 0], "saved": totals[slots, 1]})


def subtree_sums(paths: DataFrame, values: DataFrame, shards: int) -> DataFrame:
    """(digest, n_leaves, saved) summed over the nodes below each node, itself included.

    ``paths`` has the nodes of every conversation; ``values`` has each node
    once, with one conversation that contains it.
    """
    ship_package(paths.sparkSession)
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    nodes = paths.select(shard, "digest", F.coalesce("parent", F.lit(bytes(32))).alias("parent"), "depth").distinct()
    return (nodes.groupBy("shard").cogroup(values.select(shard, "digest", "n_leaves", "saved").groupBy("shard"))
            .applyInArrow(_accumulate, "digest binary, n_leaves long, saved long")
            .groupBy("digest").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined lists of each node; a node's lists follow each other."""
    node, state, done = None, None, []
    for batch in batches:
        for digest, ids in zip(batch["digest"].to_pylist(), batch["ids"].to_pylist()):
            if digest == node:
                state.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = digest, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["digest", "ends_sha256"])
            done = []
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names=["digest", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """(digest, ends_sha256): the digest of the ids, in order, of the conversations that end at a node."""
    ends = paths.groupBy("conv_id").agg(F.max_by("digest", "depth").alias("digest"))
    lists = ends.groupBy("digest", F.shiftright("conv_id", LIST_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return lists.repartition("digest").sortWithinPartitions("digest", "block").mapInArrow(
        _list_digests, "digest binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations, from the empty one at depth 0.

    ``turns`` has conv_id, turn, role and text; ``conv_ids`` may name
    conversations without turns.  A node is named by ``conv_id``, its smallest
    member, and ``depth``.  ``n_convs`` counts the conversations that begin so,
    ``n_children`` their different next turns, ``n_leaves`` the nodes below
    without a next turn.  ``saved_tokens`` counts the bytes below that need no
    second reading if equal openings are read once.  ``ends_sha256`` covers the
    ids of conversations that end here.  Turns that agree in role and text are
    equal.  Turns without a conversation id belong to none and have no node.
    """
    ids = turns.select("conv_id")
    ids = (ids if conv_ids is None else ids.union(conv_ids.select("conv_id"))).where("conv_id is not null").distinct()
    roots = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("digest"),
                       F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("n_bytes"))
    paths = saved(openings(turns).unionByName(roots), "openings")
    nodes = paths.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.min(c).alias(c) for c in ("depth", "parent", "n_bytes")))
    nodes = saved(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "digest", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    values = nodes.select("digest", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    turns_in_all, deepest = nodes.agg(F.sum("n_convs"), F.max("depth")).first()
    sums = None
    for low in reversed(range(0, (deepest or 0) + 1, LEVELS)):  # only very long conversations need a second step
        level = F.col("depth").between(low, low + LEVELS - 1)
        own = values.where(level).drop("depth")
        if sums is not None:  # what lies below the last level goes to the node above it
            below = (nodes.where(F.col("depth") == low + LEVELS).join(sums, "digest").groupBy(F.col("parent").alias("digest"))
                     .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
            own = own.join(below, "digest", "left").select(
                "digest", "conv_id", *((F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
                                       for a, b in (("n_leaves", "more_leaves"), ("saved", "more_saved"))))
        found = saved(subtree_sums(paths.where(level), own, (turns_in_all or 0) // SHARD_TURNS + 1), "subtree-sums")
        sums = found if sums is None else sums.union(found)
    above = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256(b"").hexdigest()
    return (nodes.join(sums, "digest").join(end_digests(paths), "digest", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))


def shared_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of the stored conversations."""
    return prefix_trie(read_table(spark, base_dir, "conversations"))
