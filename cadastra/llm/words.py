"""Word hashes and cached subword encoding for whole texts, inside tasks.

Words are runs of characters other than ASCII white space; upper-case A-Z are
lowered.  Hashes are 64 bits wide and come from one pass of array arithmetic
over the UTF-8 bytes of many texts, so no Python object is made per word.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Everything that tokenizers' patterns treat as white space (Unicode White_Space).
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def letter_sums(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives a 64-bit value for the bytes from each begin to each end, the same for equal strings."""
    size = 1 << max(20, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_BASE, size)[: len(data)], out=total[1:])
    return lambda begin, end: (total[end] - total[begin]) * _powers(_INVERSE, size)[begin]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin.

    The second array has one entry more than there are texts; a null or empty
    text has no words.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(p) + 1 for p in parts]) if parts else np.zeros(0, np.int64)
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    hashes = mix(letter_sums(data)(begin, end))
    return hashes, np.concatenate([[0], np.searchsorted(begin, ends)]).astype(np.int64)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one row."""
    array = batch.column(column)
    sizes = np.asarray(pc.binary_length(array).fill_null(0)).astype(np.int64) + 64
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(array)] if len(array) else [0]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


class UnitEncoder(dict):
    """Subword ids of text units, each distinct unit encoded once while it is remembered.

    A unit is a run of white space with the visible run after it.  Tokenizers
    that split text by pattern before merging never merge across the start of
    such a unit, so the ids of a text are those of its units in order.  Most
    units are plain English letters; where the tokenizer takes such a unit for
    one piece, it goes straight to the merges, which is three times as fast.
    The memory is emptied when it holds ``room`` units.
    """

    def __init__(self, path: str, count_only: bool = False, room: int = 800_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.count_only, self.room = Tokenizer.from_file(path), count_only, room
        self.merges = self.tokenizer.model
        sample = " Ab"
        if self.tokenizer.normalizer:
            sample = self.tokenizer.normalizer.normalize_str(sample)
        pieces = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(sample)] if self.tokenizer.pre_tokenizer else []
        self.lead = pieces[0][:-2] if len(pieces) == 1 and pieces[0][-2:] in ("Ab", "ab") else None
        self.lowers = bool(pieces) and pieces[0].endswith("ab")

    def _pack(self, ids: list[int]) -> int | bytes:
        return len(ids) if self.count_only else struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, texts: list[str]) -> list[list[str]]:
        """The units of each text, all of them encoded on return."""
        if len(self) > self.room:
            self.clear()
        units, rest = [_UNIT.findall(t) for t in texts], []
        for unit in set().union(*units):
            if unit not in self:
                word = unit[1:]
                if self.lead is not None and unit[0] == " " and word.isascii() and word.isalpha():
                    piece = self.lead + (word.lower() if self.lowers else word)
                    self[unit] = self._pack([t.id for t in self.merges.tokenize(piece)])
                else:
                    rest.append(unit)
        for at in range(0, len(rest), 10_000):
            some = rest[at : at + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.update((unit, self._pack(e.ids)) for unit, e in zip(some, encoded))
        return units


@lru_cache(maxsize=2)
def unit_encoder(path: str, count_only: bool = False) -> UnitEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    return UnitEncoder(path, count_only)


def token_ids(texts: list[str | None], path: str) -> list[bytes]:
    """Each text's subword ids as little-endian 32-bit integers."""
    encoder = unit_encoder(path)
    return [b"".join(map(encoder.__getitem__, u)) for u in encoder.learn([t or "" for t in texts])]


def token_counts(texts: list[str | None], path: str) -> list[int]:
    """How many subword ids each text has."""
    encoder = unit_encoder(path, True)
    return [sum(map(encoder.__getitem__, u)) for u in encoder.learn([t or "" for t in texts])]


@lru_cache(maxsize=2)
def _remembered_words(path: str) -> tuple[UnitEncoder, dict[bytes, bytes]]:
    return UnitEncoder(path, room=0), {}


def word_ids(words: list[bytes], path: str, end_id: int) -> list[bytes]:
    """Subword ids of each UTF-8 word as it stands after a space; the empty word has ``end_id`` alone."""
    encoder, known = _remembered_words(path)
    if len(known) > 800_000:
        known.clear()
    known[b""] = struct.pack("<I", end_id)
    new = [w for w in set(words) if w not in known]
    units = encoder.learn([" " + w.decode("utf-8", "replace") for w in new])
    known.update((w, b"".join(map(encoder.__getitem__, u))) for w, u in zip(new, units))
    return list(map(known.__getitem__, words))
