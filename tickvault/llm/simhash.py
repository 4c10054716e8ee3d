"""Near-duplicate documents by SimHash, with Golay codewords as fuzzy keys.

Two fingerprints are linked if they differ in few bits.  To find the links
without comparing all pairs, each fingerprint is cut into three segments.  The
binary Golay code sorts the 23-bit values into 4,096 cells; a value near a
border gets the neighbouring cells too, so that two segments which differ in
up to two bits always share a cell.  A key joins the cell of one segment with
two of the four halves of the other segments.  However four wrong bits fall,
some key survives them.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.common import map_batches, numbered, saved, with_row, without
from tickvault.llm.components import components
from tickvault.sources.tables import read_table

SHINGLE_WORDS = 4
#: Fingerprints link at this distance or less; the keys below are made for it.
MOST_BITS = 4
SEED = 42
#: Start and length of the six parts of a fingerprint; two neighbours form a segment.
PARTS = ((0, 11), (11, 11), (22, 11), (33, 10), (43, 11), (54, 10))

_GENERATOR = 0b110001110101  # of the binary Golay code of length 23
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None) -> int:
    """SimHash of the word shingles of a whole text; 0 if it has no words.

    A-Z are lower-cased; words are separated by ASCII white space.  A text of
    fewer words than a shingle has is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) > SHINGLE_WORDS else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], np.uint64)
    # eight counters of one byte share a word, so 255 hashes are summed at a time
    blocks = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    blocks[:len(hashes)] = hashes
    blocks = blocks.reshape(-1, 255)
    found = 0
    for bit in range(8):
        sums = ((blocks >> np.uint64(bit)) & _LANES).sum(axis=1)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        found |= sum(1 << (8 * int(byte) + bit) for byte in np.flatnonzero(2 * counts > len(hashes)))
    return found


def _syndromes() -> np.ndarray:
    """The remainder of each 23-bit value modulo the generator."""
    table = np.zeros(1, np.int64)
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= _GENERATOR << (high - 11)
        table = np.concatenate([table, table ^ rest])
    return table


def _errors(syndromes: np.ndarray) -> np.ndarray:
    """Per syndrome, what separates a value from the codewords of its cells (-1: no further cell).

    A value has one codeword within three bits.  Only a value at exactly three
    bits can be two bits from another cell; it also gets the five codewords at
    four bits.
    """
    table, filled = np.full((2048, 6), -1, np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            s = syndromes[error]
            table[s, filled[s]] = error
            filled[s] += 1
    return table


class FuzzyKeys:
    """Keys that fingerprints within ``MOST_BITS`` bits of each other share."""

    def __init__(self) -> None:
        self.syndromes = _syndromes()
        self.errors = _errors(self.syndromes)

    def cells(self, segment: np.ndarray) -> np.ndarray:
        """Up to six cell numbers (0 to 4095) for each 23-bit value; -1 fills the rest."""
        errors = self.errors[self.syndromes[segment]]
        return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)

    def __call__(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All keys of the fingerprints, and the position of the fingerprint that each belongs to."""
        parts = [((prints >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in PARTS]
        keys, owners, number = [], [], 0
        for s in range(3):
            cells = self.cells(parts[2 * s] | parts[2 * s + 1] << 11)
            owner, slot = np.nonzero(cells >= 0)
            others = [p for i, p in enumerate(parts) if i // 2 != s]
            for x, y in itertools.combinations(others, 2):
                keys.append(((x | y << 11)[owner] << 12 | cells[owner, slot]) << 5 | number)
                owners.append(owner)
                number += 1
        return np.concatenate(keys), np.concatenate(owners)


def _fingerprints(batch: pa.RecordBatch) -> dict:
    prints = np.array([fingerprint(t) for t in batch["text"].to_pylist()], np.uint64)
    return {"_row": batch["_row"], "doc_id": batch["doc_id"], "print": prints.view(np.int64)}


def _links(prints: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """First links (a, b) of distinct fingerprints (``print``), the components they give, and links between those.

    Fingerprints that share a key form a bucket.  Each is compared with the
    bucket's lowest and highest member.  Members that this has not joined to
    the lowest one's component are then compared with the whole bucket.  So a
    large group of copies costs a few comparisons per member, and no link
    between components is missed.
    """
    make_keys = FuzzyKeys()

    def run(batch: pa.RecordBatch) -> dict:
        values = batch["print"].to_numpy()
        keys, owners = make_keys(values.view(np.uint64))
        return {"key": keys, "print": values[owners]}

    keys = map_batches(prints, run, "key long, print long")
    close = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_BITS
    bucket = Window.partitionBy("key")
    members = saved(keys.select("key", "print", F.min("print").over(bucket).alias("low"), F.max("print").over(bucket).alias("high"))
                    .where("low <> high"), "bucket-members")
    links = saved(members.select("print", "low").where(close("print", "low")).toDF("a", "b")
                  .union(members.select("print", "high").where(close("print", "high"))).where("a <> b").distinct(),
                  "close-prints")
    roots = saved(components(links), "first-roots")
    rooted = (members.join(roots.toDF("print", "root"), "print", "left")
              .join(roots.toDF("low", "low_root"), "low", "left")
              .select("key", "print", F.coalesce("root", "print").alias("root"),
                      F.coalesce("low_root", "low").alias("low_root")))
    rooted = saved(rooted, "rooted-members")
    apart = rooted.where("root <> low_root").select("key", F.col("print").alias("a"), F.col("root").alias("a_root"))
    more = apart.join(rooted, "key").where(F.col("a_root") != F.col("root")).where(close("a", "print"))
    return links, roots, more.select("a", F.col("print").alias("b"), "a_root", F.col("root").alias("b_root"))


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints of a component."""
    links, _, more = _links(prints)
    return links.union(more.select("a", "b"))


def components_of_prints(prints: DataFrame) -> DataFrame:
    """(node, root) of all fingerprints that are linked to another one."""
    _, first, more = _links(prints)
    joined = components(more.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct()).toDF("root", "last")
    # a fingerprint without a first link stands for itself
    return first.join(joined, "root", "full_outer").select(
        F.coalesce("node", "root").alias("node"), F.coalesce("last", "root").alias("root"))


def near_groups(docs: DataFrame) -> DataFrame:
    """The groups of near copies in a table; see ``grouped``."""
    return grouped(with_row(docs, "doc_id", "text"))


def grouped(rows: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, ``print``, ``component_id`` and ``keep_row`` of each (_row, doc_id, text) row.

    ``component_id`` is the smallest id of the component and ``keep_row`` the
    row that has it (the first of several).  Null and empty texts have the
    fingerprint 0, which links like any other; null ids come last.
    """
    rows = saved(map_batches(rows, _fingerprints, "_row long, doc_id long, print long"), "fingerprints")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    distinct = saved(rows.groupBy("print").agg(best.alias("best")), "distinct-prints")
    roots = saved(components_of_prints(distinct.select("print")), "roots")
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min("best").alias("first"))
    found = saved(rooted.join(firsts, "root").select(
        "print", F.col("first.doc_id").alias("component_id"), F.col("first._row").alias("keep_row")), "near-groups")
    return rows.join(found, "print")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each component of a table; columns stay as they are, whatever their names."""
    rows = numbered(docs)
    groups = grouped(rows.select("_row", "doc.doc_id", "doc.text"))
    return without(rows, saved(groups.where("_row <> keep_row").select("_row"), "near-copies"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near copies."""
    return near_groups(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
