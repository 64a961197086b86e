"""Encodes and decodes texts with a SentencePiece model of merged pieces.

Such a model starts from characters and keeps joining the two neighbours that
form the best known piece. The order of these steps isn't replayed here.
Every prefix of a text has exactly one possible last piece, so a table of
them, filled from left to right, holds the whole encoding:

* an automaton lists all pieces that end at a character;
* of these, the last piece is the one that can stand behind the last piece of
  the prefix before it: joining the characters of both must leave just these
  two pieces;
* the ids are then read from the end of the text backwards.

The time grows with the length of the text, however long a word is.
Characters that no piece holds become the ids of their UTF-8 bytes. Where no
piece can reach across, at the start of a run of spaces and around unknown
line breaks, the text is cut, and the parts' ids are kept for the next time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Ids kept per distinct part of a text; a full cache starts anew.
CACHE_PARTS = 200_000
#: Parts longer than this are unlikely to come again.
CACHE_CHARS = 64
CHARACTER, NEVER = -1, 1 << 40


class PieceModel:
    """The pieces of a model file, and what is needed to encode with them."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds, rules = model.SentencePiece, model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or model.trainer_spec.treat_whitespace_as_suffix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
            raise ValueError(f"{path} is not a model of merged pieces with bytes for unknown characters and plain text")
        self.end_id = next(i for i, p in enumerate(model.pieces) if p.piece == model.trainer_spec.eos_piece)
        self.byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        first = self.byte_ids[0]
        # What each id stands for in a decoded text.
        self.surface = [b"" if p.type == kinds.CONTROL else model.trainer_spec.unk_surface.encode()
                        if p.type == kinds.UNKNOWN else bytes([i - first]) if p.type == kinds.BYTE
                        else p.piece.replace(SPACE, " ").encode() for i, p in enumerate(model.pieces)]
        texts = {i: p.piece for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self._add_pieces(texts, {p.piece: -p.score for p in model.pieces if p.type == kinds.NORMAL})
        alphabet = {c for t in texts.values() for c in t}
        if any(re.search(f"[^{SPACE}]{SPACE}", t) for t in texts.values()):
            raise ValueError(f"{path} has pieces that reach over a word's end")
        lines = "" if "\n" in alphabet else "\n"
        self.parts = re.compile(f"{SPACE}+[^{SPACE}{lines}]*|[^{SPACE}{lines}]+|\n+").findall
        self.known: dict[str, bytes] = {}

    def _add_pieces(self, texts: dict[int, str], costs: dict[str, float]) -> None:
        """Rank all pieces by when they are joined, and find the two parts of each."""
        order = {cost: rank for rank, cost in enumerate(sorted(set(costs.values())))}
        self.text = texts
        self.made = {i: CHARACTER if len(t) == 1 else order[costs[t]] for i, t in texts.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.joint: dict[str, int] = {}
        self.fit: dict[int, bool] = {}
        ids, reachable = {t: i for i, t in texts.items()}, set()
        self.automaton = ahocorasick.Automaton()
        for i, text in sorted(texts.items(), key=lambda p: (self.made[p[0]], len(p[1]))):
            if len(text) > 1:
                # The parts come earlier in this order, so the test knows all that could be joined before them.
                pairs = ((ids.get(text[:k]), ids.get(text[k:])) for k in range(1, len(text)))
                found = next((p for p in pairs if reachable.issuperset(p) and self._fits(*p)), None)
                if found is None:
                    continue
                self.halves[i] = found
                self.joint[text] = self.made[i]
            reachable.add(i)
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()

    def _fits(self, left: int, right: int) -> bool:
        """Whether joining the characters of both pieces leaves these two.

        The joins are undone from the last to the first. If what then touches
        could have been joined before either side was joined elsewhere, the
        pieces can't stand side by side. Of equal joins the left one comes first.
        """
        until = NEVER
        while True:
            if self.joint.get(self.text[left] + self.text[right], NEVER) < until:
                return False
            if self.made[left] > self.made[right]:
                until = self.made[left]
                left = self.halves[left][1]
            elif self.made[right] != CHARACTER:
                until = self.made[right] + 1
                right = self.halves[right][0]
            else:
                return True

    def _encode_part(self, part: str) -> bytes:
        last, fit = [None] * (len(part) + 1), self.fit
        for end, (piece, length) in self.automaton.iter(part):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if before is not None:
                    pair = before[0] << 32 | piece
                    fits = fit.get(pair)
                    if fits is None:
                        if len(fit) >= CACHE_PARTS:
                            fit.clear()
                        fits = fit[pair] = self._fits(before[0], piece)
                    if not fits:
                        continue
                last[end + 1] = piece, length
        ids, at = [], len(part)
        while at:
            if last[at]:
                piece, length = last[at]
                ids.append(piece)
                at -= length
            else:
                at -= 1
                ids += [self.byte_ids[b] for b in reversed(part[at].encode())]
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, without an end id."""
        parts = self.parts(SPACE + text.replace(" ", SPACE)) if text else []
        found = list(map(self.known.get, parts))
        for at, ids in enumerate(found):
            if ids is None:
                part = parts[at]
                ids = self.known.get(part)
                if ids is None:
                    ids = self._encode_part(part)
                    if len(part) <= CACHE_CHARS:
                        if len(self.known) >= CACHE_PARTS:
                            self.known.clear()
                        self.known[part] = ids
                found[at] = ids
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space that encoding puts before a text is taken away."""
        return _decoded(self.surface, ids)


def _decoded(surface: list[bytes], ids: list[int]) -> str:
    return b"".join(map(surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_text(model: PieceModel, text: Column, docs: DataFrame) -> Column:
    """``array<int>``: the ids of a text column of ``docs`` and an end id; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        end = np.array([known.end_id], np.int32)
        for texts in batches:
            ids = [np.concatenate([known.encode(t.as_py() or ""), end]) for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([end[:0], *ids]))

    return encode(text)


def decode_ids(model: PieceModel, ids: Column, docs: DataFrame) -> Column:
    """The text of a column of id arrays of ``docs``; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(model.surface)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([None if not x.is_valid else _decoded(shared.value, x.values.to_numpy()) for x in lists], pa.string())

    return decode(ids)
