"""Exact duplicates, found by a minimal perfect hash over the digests already known.

The distinct digests of earlier documents form an index.  It is cut into
shards by digest; each shard is one row that holds a minimal perfect hash and
one slot per digest with the full digest and the document that won it.  New
digests are looked up in their shard and compared byte by byte, since the hash
sends an unknown digest to some slot too.  Digests that the index does not
hold are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import SPACE, numbered, saved, with_row, without
from tickvault.session import ship_package
from tickvault.sources.tables import read_table

#: Digests per index shard, on average: a few megabytes of slots in one task.
SHARD_DIGESTS = 50_000
INDEX_SCHEMA = "shard int, sizes array<int>, bits binary, digests binary, winners array<bigint>"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space as one space; null counts as empty."""
    one_space = F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")
    return F.unhex(F.sha2(one_space.cast("binary"), 256))


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (four 64-bit words) falls in a level of the hash."""
    mixed = keys[:, level % 4] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level)
    mixed ^= keys[:, (level + 1) % 4] >> np.uint64(7)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def build_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, level bits and the slot of each key; slots are 0 to n - 1.

    A level keeps the keys that fall on a place alone and passes the others on.
    """
    rest, sizes, bits = np.arange(len(keys)), [], []
    slots, used = np.empty(len(keys), np.int64), 0
    while len(rest):
        size = 2 * len(rest) + 1
        at = _places(keys[rest], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slots[rest[placed]] = used + np.cumsum(alone)[at[placed]] - 1
        used += int(placed.sum())
        sizes.append(size)
        bits.append(alone)
        rest = rest[~placed]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool), slots


def find_slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The only slot where each key can be; -1 if the key is certainly unknown."""
    slots, ranks, start = np.full(len(keys), -1), np.cumsum(bits) - 1, 0
    rest = np.arange(len(keys))
    for level, size in enumerate(sizes):
        at = start + _places(keys[rest], level, size)
        hit = bits[at]
        slots[rest[hit]] = ranks[at[hit]]
        rest, start = rest[~hit], start + size
    return slots


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _index_shard(table: pa.Table) -> pa.Table:
    keys = _words(table["digest"])
    sizes, bits, slots = build_hash(keys)
    order = np.argsort(slots)
    return pa.table({
        "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
        "sizes": pa.array([sizes], pa.list_(pa.int32())),
        "bits": [np.packbits(bits).tobytes()],
        "digests": [keys[order].tobytes()],
        "winners": pa.array([table["winner"].take(pa.array(order)).to_pylist()], pa.list_(pa.int64())),
    })


def _look_up(index: pa.Table, new: pa.Table) -> pa.Table:
    winners = np.full(new.num_rows, None, object)
    if index.num_rows and new.num_rows:
        row = index.to_pylist()[0]
        keys, stored = _words(new["digest"]), np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
        slots = find_slots(keys, row["sizes"], bits)
        same = (slots >= 0) & (stored[slots] == keys).all(axis=1)
        winners[same] = np.array(row["winners"], object)[slots[same]]
    return pa.table({"digest": new["digest"].cast(pa.binary()), "winner": new["winner"].cast(pa.int64()),
                     "copies": new["copies"].cast(pa.int64()), "known": pa.array(winners.tolist(), pa.int64())})


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def build_index(known: DataFrame, shards: int) -> DataFrame:
    """One row per shard from distinct (digest, winner) rows; can be stored for later runs."""
    ship_package(known.sparkSession)
    return known.select("digest", "winner", _shard(shards)).groupBy("shard").applyInArrow(_index_shard, INDEX_SCHEMA)


def look_up(index: DataFrame, new: DataFrame, shards: int) -> DataFrame:
    """Distinct (digest, winner, copies) rows with ``known``: the indexed winner, null if there is none."""
    ship_package(new.sparkSession)
    return (index.groupBy("shard").cogroup(new.select("*", _shard(shards)).groupBy("shard"))
            .applyInArrow(_look_up, "digest binary, winner bigint, copies bigint, known bigint"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group the rows of a table by equal text; see ``grouped``."""
    return grouped(with_row(docs, "doc_id", "text"))


def grouped(rows: DataFrame) -> DataFrame:
    """Group (_row, doc_id, text) rows by equal text.

    The table is taken as two deliveries: documents up to the middle of the
    id range were there before and form the index, the later ones (and those
    without an id) are looked up in it.  Of equal texts the row with the
    smallest ``doc_id`` stays; a null id comes last, and of repeated rows the
    first in the table stays.  Returns one row per input row: ``_row``,
    ``doc_id``, ``digest``, ``keep_row``, ``keep_id``, ``group_size``.
    An empty table gives an empty result; other columns are not read.
    """
    rows = saved(rows.select("_row", "doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    first, last, total = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    middle = None if first is None else (first + last) // 2
    shards = total // SHARD_DIGESTS + 1
    old = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    per_text = lambda part: part.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("best"), F.count("*").alias("copies")
    ).select("digest", F.col("best._row").alias("winner"), "copies")
    known = saved(per_text(rows.where(old)), "known-digests")
    found = look_up(build_index(known, shards), per_text(rows.where(~old)), shards)
    groups = (known.withColumn("known", F.col("winner")).unionByName(found)
              .groupBy("digest").agg(F.coalesce(F.min("known"), F.min("winner")).alias("keep_row"),
                                     F.sum("copies").alias("group_size"))
              .where("group_size > 1"))
    keepers = rows.select(F.col("_row").alias("keep_row"), F.col("doc_id").alias("keep_id"))
    groups = saved(groups.join(keepers, "keep_row"), "text-groups")
    return rows.join(groups, "digest", "left").select(
        "_row", "doc_id", "digest", F.coalesce("keep_row", "_row").alias("keep_row"),
        F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of a table without exact copies; columns stay as they are, whatever their names."""
    rows = numbered(docs)
    groups = grouped(rows.select("_row", "doc.doc_id", "doc.text"))
    return without(rows, saved(groups.where("_row <> keep_row").select("_row"), "copies"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and the digest of its text."""
    return exact_groups(read_table(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", (F.col("_row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
