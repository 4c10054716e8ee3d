"""SentencePiece encoding and decoding with searches shared by common prefixes.

The distinct words of a batch are sorted, which lays them out as the
depth-first walk of their trie.  The forward search keeps, for every prefix,
the last piece of its encoding; the next word starts from the states of the
prefix that it shares with the one before.

The models are byte-pair models, whose encodings do not have the highest sum
of piece scores but follow the merge order.  So the search has no scores to
add: a piece may follow another only if merging would leave the border between
them.  This determines one encoding, the one that the model's own library gives.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import map_batches
from tickvault.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Rows encoded together, and words whose encodings a task remembers.
CHUNK_ROWS, REMEMBERED = 1_000, 400_000
#: A word with the spaces before it; pieces have spaces at their start only.
_UNIT = re.compile(" *[^ ]+| +")


class WordEncoder:
    """Encodes and decodes texts with a byte-pair model of the SentencePiece library."""

    def __init__(self, model: bytes):
        import sentencepiece

        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = m.get_piece_size()
        special = [m.is_control(i) or m.is_unknown(i) or m.is_byte(i) for i in range(count)]
        text = [m.id_to_piece(i).replace("▁", " ") for i in range(count)]
        self.ids = {text[i]: i for i in range(count) if not special[i]}
        self.scores = {p: m.get_score(i) for p, i in self.ids.items()}
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.reach: dict[str, int] = {}  # by the last two characters, the longest piece that ends so
        for p in self.ids:
            self.reach[p[-2:]] = max(len(p), self.reach.get(p[-2:], 1))
        self.pieces = [b"" if special[i] else text[i].encode() for i in range(count)]
        for b, i in enumerate(self.bytes):
            self.pieces[i] = bytes([b])
        self.borders: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces by merging the best neighbours again and again; for short texts."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > -np.inf:
            i = gains.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def border(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces apart."""
        if len(self.borders) > REMEMBERED:
            self.borders.clear()
        found = self.borders[left, right] = self.merge(left + right) == [left, right]
        return found

    def learn(self, words: list[str]) -> None:
        """Encode sorted distinct words; each continues from the prefix shared with the last."""
        last: list[str] = [""]  # last[i]: the last piece of the encoding of the first i characters
        before, ids, reach, borders = "", self.ids, self.reach.get, self.borders.get
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - reach(word[max(0, end - 2):end], 1)), end):
                    piece = word[start:end]
                    if piece in ids or start == end - 1:
                        apart = not start or borders((last[start], piece))
                        if apart or (apart is None and self.border(last[start], piece)):
                            last.append(piece)
                            break
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(last[end])
            out = array("i")
            for piece in reversed(found):
                if piece in ids:
                    out.append(ids[piece])
                else:
                    out.extend(self.bytes[b] for b in piece.encode())
            self.known[word] = out.tobytes()
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of whole texts; null stays null and an empty text has no pieces."""
        units = [_UNIT.findall(" " + t.replace("▁", " ")) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(sorted({u for text in units for u in text}.difference(self.known)))
        get = self.known.__getitem__
        return [None if t is None else np.frombuffer(b"".join(map(get, u)), np.int32) for t, u in zip(texts, units)]

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text of piece ids; control pieces have none."""
        if ids is None:
            return None
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


def _arrow(found: list[np.ndarray | None]) -> pa.Array:
    ends = np.cumsum([0, *(0 if f is None else len(f) for f in found)])
    offsets = pa.array(ends, pa.int32(), mask=np.array([*(f is None for f in found), False]))
    values = np.concatenate([f for f in found if f is not None] or [np.zeros(0, np.int32)])
    return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_column(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids",
                  check: str | None = None) -> DataFrame:
    """Add the piece ids of a text column; ``check`` names a column that tells if decoding gives the text back.

    A null text has null ids and a null check.  A text that contains the
    model's own space mark (U+2581) does not come back, since decoding gives a
    space.  Columns with the names of the new ones are replaced.
    """
    docs = docs.drop(ids, *[check] * bool(check))
    names = docs.columns
    encoder: list[WordEncoder] = []  # made once in each worker

    def run(batch: pa.RecordBatch) -> dict:
        if not encoder:
            encoder.append(WordEncoder(model))
        texts, parts, same = batch[text].to_pylist(), [], []
        for i in range(0, len(texts), CHUNK_ROWS):
            found = encoder[0].encode(texts[i:i + CHUNK_ROWS])
            parts.append(_arrow(found))
            if check:
                same += [None if t is None else encoder[0].decode(f) == t for t, f in zip(texts[i:], found)]
        columns = {name: batch[name] for name in names} | {ids: pa.concat_arrays(parts)}
        return columns | ({check: same} if check else {})

    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{ids}` array<int>"]
    return map_batches(docs, run, ", ".join(fields + [f"`{check}` boolean"] * bool(check)))


def decode_column(docs: DataFrame, model: bytes, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """Add the text of a column of piece ids; null stays null."""
    docs = docs.drop(text)
    names = docs.columns
    encoder: list[WordEncoder] = []

    def run(batch: pa.RecordBatch) -> dict:
        if not encoder:
            encoder.append(WordEncoder(model))
        found = [encoder[0].decode(None if i is None else np.array(i, np.int64)) for i in batch[ids].to_pylist()]
        return {name: batch[name] for name in names} | {text: found}

    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{text}` string"]
    return map_batches(docs, run, ", ".join(fields))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to the text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_column(docs, read_model(), check="decodes").select(
        "doc_id", "piece_ids", F.when(F.col("piece_ids").isNotNull(), F.size("piece_ids")).alias("n_pieces"), "decodes")
