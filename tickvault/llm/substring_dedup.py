"""Remove passages of 200 bytes or more that stand more than once in a corpus.

A suffix array of all texts would sort every byte position.  Here positions
are put into buckets by their first bytes, and a bucket that holds several
positions is refined by sorting them on the bucket numbers at a later offset.
The new numbers serve the next refinement, so each one doubles the length that
is known to be equal.  This only happens where it matters: every 200-byte string
contains an anchor, a position that its own bytes select, so equal strings
contain equal anchors, and only text around anchors that stand more than once
is refined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import map_batches, numbered, saved
from tickvault.sources.tables import read_table

#: Length of the strings that may stand only once.
LENGTH = 200
#: Bytes that select an anchor and form its first bucket.
GRAM = 32
#: Gram positions in a string of LENGTH bytes.
SPAN = LENGTH - GRAM + 1
#: Bytes of the buckets that refinement starts from: as many as one integer holds.
FIRST_BUCKETS = 8
#: Regions compared in one task, on average.
TASK_REGIONS = 20_000
#: Bytes of regions that are refined together; a larger bucket goes alone.
REFINED_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _doubled(numbers: np.ndarray, offset: int) -> np.ndarray:
    """Bucket numbers of strings twice as long (or overlapping): those here and ``offset`` later."""
    return _mixed(numbers[:-offset] * _BASE + numbers[offset:])


def grams(data: np.ndarray) -> np.ndarray:
    """The bucket number of the ``GRAM`` bytes at each position, by doubling their length."""
    numbers, size = _mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while size < GRAM:
        numbers, size = _doubled(numbers, size), 2 * size
    return numbers


def strings(numbers: np.ndarray) -> np.ndarray:
    """The bucket number of the ``LENGTH`` bytes at each position, from those of its grams."""
    size = GRAM
    while size < LENGTH:
        step = min(size, LENGTH - size)
        numbers, size = _doubled(numbers, step), size + step
    return numbers


def anchors(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, first string, last string) of each anchor, from the gram numbers of a text.

    The anchor of a string is its gram with the lowest number, the first of
    equal ones.  Neighbouring strings mostly share it, so an anchor stands for
    the strings that start from ``first`` to ``last``.
    """
    lowest, at, width = numbers, np.arange(len(numbers), dtype=np.int32), 1
    while width < SPAN:
        step = min(width, SPAN - width)
        later = lowest[step:] < lowest[:-step]
        lowest, at = np.where(later, lowest[step:], lowest[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    firsts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return at[firsts], firsts, np.r_[firsts[1:], len(at)] - 1


def _anchors(batch: pa.RecordBatch) -> dict:
    out = {name: [] for name in ("_row", "place", "gram", "context")}
    for row, text in zip(batch["_row"].to_pylist(), batch["text"].to_pylist()):
        data = np.frombuffer((text or "").encode(), np.uint8)
        if len(data) < LENGTH:
            continue
        numbers = grams(data)
        whole = strings(numbers)
        at, first, last = anchors(numbers)
        # the strings from first to last are known by the two outer ones, which touch or overlap
        context = _mixed(whole[first] * _BASE + whole[last]) + (last - first).astype(np.uint64)
        for name, values in (("_row", np.full(len(at), row)), ("place", first << 8 | last - first),
                             ("gram", numbers[at].view(np.int64)), ("context", context.view(np.int64))):
            out[name].append(values)
    return {name: np.concatenate(values) if values else [] for name, values in out.items()}


def _regions(batch: pa.RecordBatch) -> dict:
    out = {name: [] for name in ("_row", "first", "gram", "bytes")}
    for row, text, ranges in zip(batch["_row"].to_pylist(), batch["text"].to_pylist(), batch["ranges"].to_pylist()):
        data = text.encode()
        for r in ranges:
            for name, value in (("_row", row), ("first", r["first"]), ("gram", r["gram"]),
                                ("bytes", data[r["first"]:r["last"] + LENGTH])):
                out[name].append(value)
    return out


def repeated_starts(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions whose ``LENGTH`` bytes stand more than once in ``data``, by refining buckets.

    ``left`` says how many bytes follow from each position in its own text; no
    string reaches beyond them.  Bucket numbers are equal just where the bytes are.
    """
    padded = np.concatenate([data, np.zeros(FIRST_BUCKETS, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, FIRST_BUCKETS)[:len(data)].copy().view(np.uint64).ravel()
    numbers, used, size = np.zeros(len(data), np.uint32), 0, FIRST_BUCKETS
    open_ = np.flatnonzero(left >= size).astype(np.int32)
    keys = keys[open_]
    while True:
        order = np.argsort(keys)
        keys, members = keys[order], open_[order]
        del order
        new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
        numbers[members] = np.cumsum(new, dtype=np.uint32) + np.uint32(used)
        used += len(members)
        # a bucket with one member keeps its number and is never sorted again
        open_ = np.sort(members[~(new & np.r_[new[1:], True][:len(new)])])
        if size == LENGTH:
            return open_
        step = min(size, LENGTH - size)
        size += step
        open_ = open_[left[open_] >= size]
        keys = (numbers[open_].astype(np.uint64) << np.uint64(32)) | numbers[open_ + step]


def _repeats(batches):
    """Per region the outermost strings that stand in it and once more in the regions of its gram."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("gram")
    gram, sizes = table["gram"].to_numpy(), pc.binary_length(table["bytes"]).to_numpy()
    edges = [*np.flatnonzero(gram[1:] != gram[:-1]) + 1, len(gram)]
    total, begin = np.r_[0, np.cumsum(sizes, dtype=np.int64)], 0
    for edge, following in zip(edges, [*edges[1:], None]):
        if following is None or total[following] - total[begin] > REFINED_BYTES:
            yield from _repeats_among(table.slice(begin, edge - begin), sizes[begin:edge])
            begin = edge


def _repeats_among(regions: pa.Table, sizes: np.ndarray):
    ends = np.cumsum(sizes, dtype=np.int32)
    left = np.repeat(ends, sizes)
    left -= np.arange(len(left), dtype=np.int32)
    starts = repeated_starts(np.frombuffer(b"".join(regions["bytes"].to_pylist()), np.uint8), left).astype(np.int64)
    if len(starts):
        owner = np.searchsorted(ends, starts, side="right")
        edge = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        own, low, high = owner[edge], starts[edge], starts[np.r_[edge[1:], len(owner)] - 1]
        first = regions["first"].to_numpy()[own] - (ends - sizes)[own]
        yield pa.RecordBatch.from_arrays(
            [pa.array(regions["_row"].to_numpy()[own]), pa.array(first + low), pa.array(first + high + LENGTH)],
            names=["_row", "start", "stop"])


def _exploded(batch: pa.RecordBatch) -> dict:
    found = [strings(grams(np.frombuffer(r, np.uint8))) for r in batch["bytes"].to_pylist()]
    counts = np.array([len(f) for f in found])
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return {"gram": np.repeat(batch["gram"].to_numpy(), counts), "string": np.concatenate(found).view(np.int64),
            "_row": np.repeat(batch["_row"].to_numpy(), counts), "start": np.repeat(batch["first"].to_numpy(), counts) + offset}


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(_row, start, stop) in bytes: together they cover every repeated string of a numbered table's texts.

    Anchors with the same text around them repeat as a whole; gram and text
    around it must both have equal numbers.  Anchors that only share their gram
    are compared string by string, on the bytes: one region of each text goes to
    the task that refines the gram's bucket.  Grams with more texts than
    ``TASK_REGIONS`` are spread by the numbers of their strings instead.  All
    strings of an anchor contain it, so the repeated ones cover one span.
    """
    texts = docs.select("_row", "text")
    first, last = F.shiftright("place", 8), F.shiftright("place", 8) + F.col("place").bitwiseAND(255)
    found = saved(map_batches(texts, _anchors, "_row long, place long, gram long, context long"), "anchors")
    contexts = found.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct("_row", "place")).alias("at"))
    contexts = saved(contexts.select("gram", "context", "n", "at.*"), "anchor-texts")
    spans = found.join(contexts.where("n > 1").select("gram", "context"), ["gram", "context"]).select(
        "_row", first.alias("start"), (last + LENGTH).alias("stop"))
    alike = saved(contexts.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1"), "alike-grams")
    ranges = (contexts.join(alike, "gram").groupBy("_row")
              .agg(F.collect_list(F.struct(first.alias("first"), last.alias("last"), "gram")).alias("ranges")))
    regions = saved(map_batches(texts.join(ranges, "_row"), _regions, "_row long, first long, gram long, bytes binary"), "regions")
    crowded = alike.where(F.col("texts") > TASK_REGIONS).select("gram")
    tasks = regions.count() // TASK_REGIONS + 1
    few = (regions.join(crowded, "gram", "left_anti").repartition(tasks, "gram")
           .mapInArrow(_repeats, "_row long, start long, stop long"))
    many = map_batches(regions.join(crowded, "gram", "left_semi"), _exploded, "gram long, string long, _row long, start long")
    twice = many.groupBy("gram", "string").agg(F.count("*").alias("n")).where("n > 1").select("gram", "string")
    many = many.join(twice, ["gram", "string"]).select("_row", "start", (F.col("start") + LENGTH).alias("stop"))
    return spans.union(few).union(many)


def _kept(batch: pa.RecordBatch) -> dict:
    out = {name: [] for name in ("kept", "n_bytes", "spans")}
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        data, merged, at, kept = (text or "").encode(), [], 0, []
        for s in sorted(spans or [], key=lambda s: s["start"]):
            if merged and s["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], s["stop"])
            else:
                merged.append(s)
        for s in merged:
            kept.append(data[at:s["start"]])
            at = s["stop"]
        out["kept"].append(b"".join([*kept, data[at:]]))
        out["n_bytes"].append(len(data))
        out["spans"].append(merged)
    return {"_row": batch["_row"], "doc_id": batch["doc_id"], **out}


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, ``kept`` (bytes), ``n_bytes`` and removed ``spans`` of each row of a stored table.

    Null texts are empty.  Cuts follow bytes, so ``kept`` may begin or end
    inside a character.
    """
    docs = numbered(docs).select("_row", "doc.doc_id", "doc.text")
    spans = saved(repeated_spans(docs), "repeated-spans").groupBy("_row").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    return map_batches(docs.join(spans, "_row", "left"), _kept,
                       "_row long, doc_id long, kept binary, n_bytes long, spans array<struct<start: long, stop: long>>")


def repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the size of its text, what is removed of it, and the digest of the rest."""
    rows = remove_repeats(read_table(spark, base_dir, "documents"))
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
