"""Conversations as training text, in a template that can be read back without loss.

Control strings mark the turns.  A text may contain such strings itself, so each
turn is read back by the template's parser as soon as it is written.  If this
gives another turn, the control strings inside the text are escaped.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import saved, sized
from tickvault.llm.conversations import in_order
from tickvault.session import ship_package
from tickvault.sources.tables import read_table

#: What stands before and after a turn's text.  Other roles are named, as a JSON string, before their text.
TEMPLATE = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>>\n", "\n<</SYS>>")}
OTHER = ("[ROLE] ", " [/ROLE]")
_MARKS = {**TEMPLATE, None: OTHER}
_CONTROL = re.compile(r"</?s>|<</?SYS>>|\[/?INST\]|\[/?ROLE\]")
#: The first character of a control string and the backslashes that escape it.
_ESCAPES = re.compile(r"<\\*(?=</?SYS>>|/?s>)|\[\\*(?=/?(?:INST|ROLE)\])")
#: Characters of a conversation in one row; a longer one continues in the next part.
PART_CHARS = 16_000_000
FORMATTED = "conv_id long, piece long, part long, formatted string, loss array<struct<start: int, stop: int>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escaped(text: str) -> str:
    """The text with one more backslash in each control string, escaped ones included."""
    return _ESCAPES.sub(lambda m: m[0] + "\\", text)


def unescaped(text: str) -> str:
    """The text with one backslash less in each escaped control string."""
    return _ESCAPES.sub(lambda m: m[0][:-1] if len(m[0]) > 1 else m[0], text)


def turns_in(formatted: str) -> Iterator[tuple[str | None, int, int]]:
    """(role, start, stop) of each turn's text as written; no control string may stand inside it.

    The role is null for a turn that names its own.
    """
    at = 0
    while at < len(formatted):
        role = next((r for r, (before, _) in _MARKS.items() if formatted.startswith(before, at)), "")
        control = _CONTROL.search(formatted, at + len(_MARKS[role][0])) if role != "" else None
        if not control:
            raise ValueError(f"no turn at character {at}")
        before, after = _MARKS[role]
        start, stop = at + len(before), control.end() - len(after)
        if stop < start or not formatted.startswith(after, stop):
            raise ValueError(f"the turn at character {at} does not end as it began")
        yield role, start, stop
        at = control.end()


def read(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    found = []
    for role, start, stop in turns_in(formatted):
        text = unescaped(formatted[start:stop])
        if role is None:
            role, end = json.JSONDecoder().raw_decode(text)
            text = text[end + 1:]
        found.append((role, text))
    return found


def written(role: str, text: str) -> str:
    """A turn in the template, escaped as often as it takes to read the same turn back."""
    before, after = TEMPLATE.get(role, OTHER)
    inside = text if role in TEMPLATE else f"{json.dumps(role, ensure_ascii=False)} {text}"
    while True:
        turn = before + inside + after
        try:
            if read(turn) == [(role, text)]:
                return turn
        except ValueError:
            pass
        inside = escaped(inside)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, part, turns, loss, size = None, 0, [], [], 0

    def row() -> dict:
        return {"conv_id": key[0], "piece": key[1], "part": part, "formatted": "".join(turns), "loss": loss}

    for batch in batches:
        done = []
        for *own, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "piece", "role", "text"))):
            if own != key or size >= PART_CHARS:
                if key:
                    done.append(row())
                part = part + 1 if own == key else 0
                key, turns, loss, size = own, [], [], 0
            turn = written(role, text)
            if role == "assistant":
                before, after = TEMPLATE[role]
                loss.append({"start": size + len(before), "stop": size + len(turn) - len(after)})
            turns.append(turn)
            size += len(turn)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_FORMATTED)
    if key:
        yield pa.RecordBatch.from_pylist([row()], schema=_FORMATTED)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation as text, with the places that a model learns from (the assistant's texts).

    ``turns`` has conv_id, turn, role and text; ``in_order`` tells their order
    and what nulls mean.  A conversation is one row, unless it is very long:
    then its rows follow each other by ``piece`` and ``part``.  Turns without a
    conversation id form one conversation.
    """
    ship_package(turns.sparkSession)
    return in_order(turns).mapInArrow(_format, FORMATTED)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and digests of each conversation; its rows follow each other."""
    conv, state = None, None

    def result() -> dict:
        n_turns, turns, loss_chars, loss, chars = state
        return {"conv_id": conv, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    for batch in batches:
        done = []
        for c, formatted, loss in zip(*(batch[name].to_pylist() for name in ("conv_id", "formatted", "loss"))):
            if state is None or c != conv:
                if state:
                    done.append(result())
                conv, state = c, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            for span in loss:
                text = unescaped(formatted[span["start"]:span["stop"]])
                state[2] += len(text)
                state[3].update(text.encode())
            state[4] += len(formatted)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_DIGESTS)
    if state:
        yield pa.RecordBatch.from_pylist([result()], schema=_DIGESTS)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the parser finds in ``formatted_conversations``: counts and digests of the turns and of the learned text.

    The text is stored first and read from there.  Only conversations of
    several rows are brought together.
    """
    ship_package(formatted.sparkSession)
    stored = saved(formatted, "formatted-conversations")
    several = saved(stored.groupBy(F.col("conv_id").alias("of")).agg(F.count("*").alias("n")).where("n > 1"), "long-conversations")
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    short = stored.join(sized(several), same, "left_anti").mapInArrow(_read_back, DIGESTS)
    if several.isEmpty():
        return short
    long = stored.join(sized(several), same, "left_semi").repartition("conv_id").sortWithinPartitions("conv_id", "piece", "part")
    return short.union(long.mapInArrow(_read_back, DIGESTS))


def chat_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored conversations, formatted and read back."""
    return read_back(formatted_conversations(read_table(spark, base_dir, "conversations")))
