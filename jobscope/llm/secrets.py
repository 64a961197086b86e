"""Finds credentials in texts: by patterns, and by the formats learned from them.

Three patterns find assignments to telling names, access keys and long hex
numbers. Their matches are labelled credentials, from which a grammar is
inferred per kind, as in ALERGIA (Carrasco and Oncina, 1994): the strings form
a prefix tree, and states whose ways to go on are statistically compatible
are merged into a probabilistic automaton. One more automaton learns
ordinary strings. Every other long string with a digit is then scored, and it
is reported when a credential format explains it much better than the
ordinary one does.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.session import stored

KINDS = ("assign", "access", "hex")
#: Kind of the spans that only a learned format explains.
LEARNED = "format"
ORDINARY = "ordinary"

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}")

#: Characters are told apart as digits, hex letters and other letters, each in both cases; symbols stay.
SYMBOLS = {ord(c): s for s, chars in {
    "0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items()
    for c in chars}
UNSEEN = math.log(1e-4)
END = ""


def base_spans(text: str) -> list[tuple[int, str, int, int]]:
    """``(start, kind, end, start of the credential)`` of all pattern matches, by start and kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return [(start, KINDS[kind], end, value) for start, kind, end, value in sorted(found)]


def candidates(text: str, taken: list[tuple[int, str, int, int]]) -> list[tuple[int, int]]:
    """Long strings with a digit that don't touch a pattern match."""
    starts = [start for start, *_ in taken]
    # How far the matches up to each one reach.
    reach = [0, *accumulate((end for _, _, end, _ in taken), max)]
    return [m.span() for m in CANDIDATE.finditer(text) if reach[bisect_left(starts, m.end())] <= m.start()]


class Automaton:
    """A probabilistic automaton over character classes, learned from strings."""

    def __init__(self, strings: Iterable[str], confidence: float = 0.05):
        self.seen: list[int] = [0]
        self.ends: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        for string in strings:
            self._insert(string.translate(SYMBOLS))
        self._merge_compatible()

    def _insert(self, symbols: str) -> None:
        state = 0
        self.seen[0] += 1
        for symbol in symbols:
            self.taken[state][symbol] = self.taken[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.seen)
                self.seen.append(0)
                self.ends.append(0)
                self.next.append({})
                self.taken.append({})
            state = self.next[state][symbol]
            self.seen[state] += 1
        self.ends[state] += 1

    def _compatible(self, one: int, other: int) -> bool:
        """Whether no frequency below the two states differs by more than Hoeffding's bound."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if most >= 1:
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(symbol, 0) / n - self.taken[b].get(symbol, 0) / m) > most:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for symbol, count in self.taken[b].items():
                self.taken[a][symbol] = self.taken[a].get(symbol, 0) + count
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_compatible(self) -> None:
        kept, settled = [0], {0}
        waiting = deque((0, symbol) for symbol in sorted(self.next[0]))
        while waiting:
            parent, symbol = waiting.popleft()
            state = self.next[parent][symbol]
            if state in settled:
                continue
            twin = next((k for k in kept if self._compatible(k, state)), None)
            if twin is None:
                kept.append(state)
                settled.add(state)
                waiting.extend((state, s) for s in sorted(self.next[state]))
            else:
                self.next[parent][symbol] = twin
                self._fold(twin, state)
                # Folding may have given a settled state new ways to go on.
                waiting.extend((k, s) for k in kept for s in sorted(self.next[k]) if self.next[k][s] not in settled)

    def log_likelihood(self, symbols: str) -> float:
        """Log-probability of a string of character classes, its end included."""
        state, total = 0, 0.0
        for symbol in symbols:
            if symbol not in self.next[state]:
                return total + UNSEEN * (len(symbols) + 1)
            total += math.log(self.taken[state][symbol] / self.seen[state])
            state = self.next[state][symbol]
        return total + (math.log(self.ends[state] / self.seen[state]) if self.ends[state] else UNSEEN)


class Formats:
    """Learned credential formats beside that of ordinary strings.

    A string belongs to a format when its log-probability there exceeds the
    ordinary one by ``margin`` and is, per character, no lower than that of
    the worst of the format's own strings.
    """

    def __init__(self, labelled: dict[str, list[str]], margin: float = 12.0):
        self.margin = margin
        self.ordinary = Automaton(labelled[ORDINARY]) if labelled.get(ORDINARY) else None
        self.kinds = {k: Automaton(v) for k, v in labelled.items() if k != ORDINARY and v}
        self.lowest = {k: min(self._mean(a, v.translate(SYMBOLS)) for v in labelled[k]) for k, a in self.kinds.items()}
        self.accepts = lru_cache(100_000)(self._accepts)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "accepts"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.accepts = lru_cache(100_000)(self._accepts)

    @staticmethod
    def _mean(automaton: Automaton, symbols: str) -> float:
        return automaton.log_likelihood(symbols) / (len(symbols) + 1)

    def _accepts(self, symbols: str) -> bool:
        plain = self.ordinary.log_likelihood(symbols) if self.ordinary else UNSEEN * (len(symbols) + 1)
        return any(a.log_likelihood(symbols) > plain + self.margin and self._mean(a, symbols) >= self.lowest[k]
                   for k, a in self.kinds.items())

    def is_credential(self, string: str) -> bool:
        return self.accepts(string.translate(SYMBOLS))


def fit_formats(docs: DataFrame, text_col: str = "text", max_strings: int = 500) -> Formats:
    """Learn the formats from the pattern matches of all documents.

    At most ``max_strings`` distinct strings of each kind are learned from,
    chosen by a hash. Without any pattern match there is no format, and
    nothing is reported beyond the patterns.
    """
    texts = docs.select(F.col(text_col).cast("binary").alias("text")).where(F.col("text").isNotNull())

    def chosen(strings: dict[str, int]) -> dict[str, int]:
        return dict(sorted(strings.items(), key=lambda s: (s[1], s[0]))[:max_strings])

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The strings of each kind that the task's documents can add to the choice."""
        found: dict[str, dict[str, int]] = {kind: {} for kind in (*KINDS, ORDINARY)}
        for batch in batches:
            for raw in batch.column(0):
                text = raw.as_py().decode("utf-8", "replace")
                spans = base_spans(text)
                for kind, start, end in [*((kind, value, end) for _, kind, end, value in spans),
                                         *((ORDINARY, *span) for span in candidates(text, spans))]:
                    string = text[start:end]
                    found[kind][string] = xxhash.xxh64_intdigest(string, seed=42) - (1 << 63)
                    if len(found[kind]) > 20 * max_strings:
                        found[kind] = chosen(found[kind])
        rows = [(kind, string, at) for kind, strings in found.items() for string, at in chosen(strings).items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*rows)], names=["kind", "value", "at"])

    strings = stored(texts.mapInArrow(labelled, "kind string, value string, at bigint").distinct(), "labelled-credentials")
    found: dict[str, list[str]] = {}
    for kind in (*KINDS, ORDINARY):
        some = strings.where(F.col("kind") == kind).orderBy("at", "value").limit(max_strings)
        found[kind] = [r.value for r in some.collect()]
    return Formats(found)


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def secrets_in(formats: Formats, text: Column, docs: DataFrame) -> Column:
    """``struct<n_assign, n_access, n_hex, base_sha256, spans>`` for a text column of ``docs``.

    ``spans`` lists all finds as ``kind:start:end`` in code points, by start
    and kind, joined with commas; ``base_sha256`` is the digest of such a list
    of the pattern matches alone. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf("n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for raw in texts:
                text = (raw or b"").decode("utf-8", "replace")
                spans = base_spans(text)
                base = [(start, kind, end) for start, kind, end, _ in spans]
                learned = [(s, LEARNED, e) for s, e in candidates(text, spans) if shared.value.is_credential(text[s:e])]
                kinds = [kind for _, kind, _ in base]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(sorted(base + learned, key=lambda x: x[0]))))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scan(text.cast("binary"))
