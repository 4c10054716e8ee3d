"""Credentials in texts: fixed patterns, and formats learned from what they find.

The patterns find values that follow a name such as "password", access keys
and long hexadecimal strings.  From those values a probabilistic automaton is
inferred: their prefix tree is built and states whose continuations are
statistically alike are merged.  Every other token is then scored by how likely
the automaton is to write it, compared with ordinary tokens and with how rare
credentials are among them.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import map_batches, saved, with_row
from tickvault.sources.tables import read_table

#: Kind, pattern, group that holds the value, and the value's least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
#: The same matches, without stopping at each short run of a-f.
_HEX_RUN = re.compile(r"[0-9a-f]{24,}")
LEARNED = "format"
#: Ordinary tokens: as long as the shortest value that a pattern takes.
SHORTEST = min(least for *_, least in PATTERNS)
#: Character classes that formats are made of; other token characters become "-".
_CLASSES = str.maketrans({c: k for k, letters in (("A", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("0", "0123456789"), ("a", "abcdef"),
                                                  ("x", "ghijklmnopqrstuvwxyz"), ("-", "+/_=-")) for c in letters})
#: Characters of a value that the automata are inferred from.
FIT_CHARS = 200
#: Values and ordinary tokens that the automata are inferred from, at most (the lowest hashes).
FIT_VALUES = 5_000
#: Confidence of the test that keeps two states apart, and least log-odds per character of a credential.
ALPHA, LEAST_ODDS = 0.05, 0.5
SPANS = "array<struct<start: int, stop: int, kind: int>>"


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, kind number, value) of the fixed patterns, by start and kind."""
    found = []
    for number, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in (_HEX_RUN if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), m.end(), number, m[group]))
    return sorted(found)


def tokens_from(shortest: int) -> re.Pattern:
    """Matches whole tokens of at least ``shortest`` characters."""
    return re.compile(rf"[A-Za-z0-9+/_=-]{{{shortest},}}")


def candidates(text: str, taken: list[tuple[int, int, int, str]], token: re.Pattern) -> list[tuple[int, str]]:
    """(start, token) of the tokens that no fixed pattern touches; ``taken`` is sorted by start."""
    found, i, reached = [], 0, 0  # reached: the furthest end of the spans that start before the token's end
    for m in token.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            reached = max(reached, taken[i][1])
            i += 1
        if reached <= m.start():
            found.append((m.start(), m[0]))
    return found


def shape(value: str) -> str:
    """The value's characters by class, which credentials of one format share."""
    return re.sub("[^A0ax]", "-", value.translate(_CLASSES))


class Automaton:
    """A probabilistic automaton inferred from values by merging states of their prefix tree."""

    def __init__(self, values: list[str], alpha: float = ALPHA):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]  # per state, by symbol; "" is the end
        for value in values:
            at = 0
            for symbol in shape(value):
                self.count[at][symbol] += 1
                if symbol not in self.next[at]:
                    self.next[at][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                at = self.next[at][symbol]
            self.count[at][""] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        kept, waiting = [0], [(0, s) for s in self.next[0]]
        while waiting:
            source, symbol = waiting.pop(0)
            state = self.next[source][symbol]
            same = next((k for k in kept if self._alike(k, state)), None)
            if same is None:
                kept.append(state)
                waiting += [(state, s) for s in self.next[state]]
            else:
                self.next[source][symbol] = same
                new = self._fold(same, state)
                waiting += [(k, s) for k, s in new if k in kept]
        self.states = len(kept)

    def _alike(self, a: int, b: int) -> bool:
        """Hoeffding's test on every symbol's share, for the states and all that follow them."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.count[a].total(), self.count[b].total()
            if not n or not m:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for s in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a][s] / n - self.count[b][s] / m) > limit:
                    return False
            pairs += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, into: int, tree: int) -> list[tuple[int, str]]:
        """Add a subtree's counts to a state and those that follow; returns the branches it gained."""
        gained, pairs = [], [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.count[into].update(self.count[tree])
            for s, t in self.next[tree].items():
                if s in self.next[into]:
                    pairs.append((self.next[into][s], t))
                else:
                    self.next[into][s] = t
                    gained.append((into, s))
        return gained

    def log_likelihood(self, value: str) -> float:
        """Mean log-probability per symbol; after one that a state has not seen, it starts again."""
        total, at, symbols = 0.0, 0, [*shape(value), ""]
        for symbol in symbols:
            total += math.log((self.count[at][symbol] + 0.1) / (self.count[at].total() + 0.7))
            at = self.next[at].get(symbol, 0)
        return total / len(symbols)


def _hash(token: str) -> tuple[int, str]:
    return zlib.crc32(token.encode()), token


def _sampled(batch: pa.RecordBatch) -> dict:
    """Values of the fixed patterns by row; the batch's first row also gets its ordinary tokens of the lowest hashes."""
    values, tokens, lowest, token = [], [], set(), tokens_from(SHORTEST)
    for text in batch["text"].to_pylist():
        base = base_spans(text or "")
        values.append([v[:FIT_CHARS] for *_, v in base])
        others = [v[:FIT_CHARS] for v in ([v for _, v in candidates(text, base, token)] if base else token.findall(text or ""))]
        tokens.append(len(others))
        lowest.update(others)
        if len(lowest) > 20 * FIT_VALUES:
            lowest = set(heapq.nsmallest(FIT_VALUES, lowest, key=_hash))
    lowest = [{"hash": h, "value": v} for h, v in heapq.nsmallest(FIT_VALUES, map(_hash, lowest))]
    return {"values": values, "tokens": tokens, "others": [lowest] + [[]] * (len(values) - 1)}


def _lowest(values: DataFrame) -> list[str]:
    """Up to ``FIT_VALUES`` distinct values with the lowest ``hash``, always the same ones for the same table."""
    return [r["value"] for r in values.distinct().orderBy("hash", "value").limit(FIT_VALUES).collect()]


class Formats:
    """Tells credentials from ordinary tokens by the formats and lengths of both.

    ``values`` and ``tokens`` are the numbers of credentials and of ordinary
    tokens in the corpus: the rarer credentials are, the more a token has to
    look like one.
    """

    def __init__(self, credentials: list[str], ordinary: list[str], values: int, tokens: int):
        self.secret, known = Automaton(credentials), Counter(map(len, credentials))
        # an unlabelled credential among the ordinary tokens would teach the second automaton its format
        usual = sorted(map(self.secret.log_likelihood, credentials))[len(credentials) // 50:][:1]
        ordinary = [t for t in ordinary if len(t) not in known or self.secret.log_likelihood(t) < usual[0]]
        self.other = Automaton(ordinary)
        self.lengths = known, Counter(map(len, ordinary))
        self.least = math.log(max(1.0, tokens / values)) if values else math.inf

    def _length_odds(self, length: int) -> float:
        """Merged states forget how long a value is.  A tenth of each share is spread over all lengths."""
        secret, other = (0.9 * c[min(length, FIT_CHARS)] / max(1, c.total()) + 0.1 / FIT_CHARS for c in self.lengths)
        return math.log(secret / other)

    def match(self, token: str) -> bool:
        odds = self.secret.log_likelihood(token) - self.other.log_likelihood(token)
        return odds >= LEAST_ODDS and odds * (len(token) + 1) + self._length_odds(len(token)) >= self.least


def find_secrets(docs: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, ``base`` and ``learned`` spans of each row of a table.

    Spans count code points; ends are exclusive.  A null text has no spans.
    The learned formats come from the values of the fixed patterns: these are
    the labelled credentials, and the tokens beside them stand for the rest.
    Every token that is at least as long as the shortest of these values is
    scored.  Texts are read twice, first for the formats and then for the
    scores, because a list of all tokens would be as large as the texts.
    """
    found = saved(map_batches(docs.select("text"), _sampled, "values array<string>, tokens long, "
                              "others array<struct<hash: long, value: string>>"), "secret-formats")
    credentials = _lowest(found.select(F.explode("values").alias("value")).select(F.xxhash64("value").alias("hash"), "value"))
    ordinary = _lowest(found.select(F.explode("others").alias("o")).select("o.*"))
    total = found.agg(F.sum(F.size("values")).alias("values"), F.sum("tokens").alias("tokens"),
                      F.min(F.array_min(F.transform("values", F.length))).alias("shortest")).first()
    token = tokens_from(total["shortest"] or SHORTEST)
    formats = Formats(credentials, ordinary, total["values"] or 0, total["tokens"] or 0)

    def score(batch: pa.RecordBatch) -> dict:
        out, match = defaultdict(list), lru_cache(100_000)(formats.match)
        for text in batch["text"].to_pylist():
            text = text or ""
            base = base_spans(text)
            # a format is scored once, however many tokens have it
            likely = {s for s in set(token.findall(text.translate(_CLASSES))) if match(s)}
            learned = [(a, v) for a, v in candidates(text, base, token) if shape(v) in likely] if likely else []
            out["base"].append([{"start": a, "stop": b, "kind": k} for a, b, k, _ in base])
            out["learned"].append([{"start": a, "stop": a + len(v), "kind": len(PATTERNS)} for a, v in learned])
        return {"_row": batch["_row"], "doc_id": batch["doc_id"], **out}

    return map_batches(with_row(docs, "doc_id", "text"), score, f"_row long, doc_id long, base {SPANS}, learned {SPANS}")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of secrets by pattern and the places of all of them."""
    rows = find_secrets(read_table(spark, base_dir, "documents"))
    names = F.array(*(F.lit(k) for k, *_ in PATTERNS), F.lit(LEARNED))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
    number = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return rows.select("doc_id", *(number(i).alias(f"n_{k}") for i, (k, *_) in enumerate(PATTERNS)),
                       F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                       listed(F.concat("base", "learned")).alias("spans"))
