"""Align the tokens of two subword tokenizers over whole texts.

Both tokenizers cut the same bytes, a space and then the text.  Tokens of both
are sorted by start; wherever a start reaches the furthest end so far, a new
group begins, so a group is the shortest stretch that both cut out alike.  The
tokens of a group are linked with each other, and every link is weighed by the
number of documents that hold the same pair of ids.

Texts are aligned unit by unit, a unit being white space and the visible run
after it: neither tokenizer merges across the start of a unit, so each distinct
unit is aligned once for as long as a worker remembers it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.words import slices
from cadastra.session import save_shared

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space that some vocabularies join to the characters before it: a unit goes on across it.
_JOINED = "\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:[{_JOINED}][{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs array<long>, times array<long>"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next free one from 256."""
    shown = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def coalesce(starts: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of intervals by start, then kind, and the number of the group of each one in that order."""
    order = np.lexsort((kinds, starts))
    reach = np.maximum.accumulate(ends[order])
    return order, np.concatenate([[0], np.cumsum(starts[order][1:] >= reach[:-1])]).astype(np.int64) if len(order) else order


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` on, as many as its size."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class UnitAligner(dict):
    """Numbers of known units, and per number the unit's tokens, groups and linked id pairs.

    ``a`` is a byte-level vocabulary file of tokenizers, ``b`` a model file of
    sentencepiece that writes spaces as U+2581 and unknown bytes as ``<0xHH>``.
    The memory is emptied when it holds ``room`` units.
    """

    def __init__(self, a: str, b: str, room: int = 400_000):
        import sentencepiece
        from tokenizers import Tokenizer

        super().__init__()
        self.room = room
        self.first, self.second = Tokenizer.from_file(a), sentencepiece.SentencePieceProcessor(model_file=b)
        self.first.encode_special_tokens = True
        letters, size = byte_letters(), self.first.get_vocab_size()
        entries = [self.first.id_to_token(i) or "" for i in range(size)]
        whole = lambda entry: all(c in letters for c in entry)
        self.a_bytes = [bytes(letters[c] for c in e) if whole(e) else e.encode() for e in entries]
        self.width = self.second.vocab_size()
        hexed = re.compile("<0x([0-9A-F]{2})>")
        piece = lambda p: bytes.fromhex(m[1]) if (m := hexed.fullmatch(p)) else p.replace("\u2581", " ").encode()
        self.b_bytes = [piece(self.second.id_to_piece(i)) for i in range(self.width)]
        self.lengths = [np.array(list(map(len, table)), np.int64) for table in (self.a_bytes, self.b_bytes)]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.groups: list[str] = []
        self.exact = np.zeros(0, bool)
        # per unit: tokens of a, tokens of b, groups, links, where its pairs begin, how many they are
        self.facts = np.zeros((0, 6), np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, units: list[str]) -> None:
        """Align distinct units that are not known yet."""
        a_ids = [e.ids for e in self.first.encode_batch_fast(units, add_special_tokens=False)]
        # a line feed never merges, so what follows it is cut as inside a text
        b_ids = [ids[2:] for ids in self.second.encode(["\n" + u for u in units], num_threads=1)]
        joined = lambda table, ids: b"".join(map(table.__getitem__, ids))
        exact = np.array([joined(self.a_bytes, a) == joined(self.b_bytes, b) == u.encode("utf-8", "replace") for u, a, b in zip(units, a_ids, b_ids)], bool)
        sides = []
        for ids, lengths in ((a_ids, self.lengths[0]), (b_ids, self.lengths[1])):
            counts = np.array([len(i) if e else 0 for i, e in zip(ids, exact)], np.int64)
            flat = np.fromiter(chain.from_iterable(i for i, e in zip(ids, exact) if e), np.int64, counts.sum())
            sides.append((counts, flat, np.cumsum(lengths[flat]), lengths[flat]))
        (n_a, a_flat, a_end, a_len), (n_b, b_flat, b_end, b_len) = sides
        kinds = np.repeat([0, 1], [len(a_flat), len(b_flat)])
        ids = np.concatenate([a_flat, b_flat])
        unit = np.concatenate([np.repeat(np.arange(len(units)), n) for n in (n_a, n_b)])
        ends = np.concatenate([a_end, b_end])
        order, group = coalesce(ends - np.concatenate([a_len, b_len]), ends, kinds)
        kinds, ids, unit = kinds[order], ids[order], unit[order]
        n_groups = np.bincount(unit[np.unique(group, return_index=True)[1]], minlength=len(units))

        # within a group every distinct id of one side meets every distinct id of the other
        total, sides = (int(group[-1]) + 1 if len(group) else 0), []
        for kind, width in ((0, len(self.a_bytes)), (1, self.width)):
            keys, times = np.unique(group[kinds == kind] * width + ids[kinds == kind], return_counts=True)
            sides.append((keys // width, keys % width, times))
        (a_group, a_id, a_times), (b_group, b_id, b_times) = sides
        partners = np.bincount(b_group, minlength=total)
        begin = np.cumsum(partners) - partners
        left = np.repeat(np.arange(len(a_id)), partners[a_group])
        right = _ranges(begin[a_group], partners[a_group])
        pairs, times = a_id[left] * self.width + b_id[right], a_times[left] * b_times[right]
        unit_of_group = np.zeros(total, np.int64)
        unit_of_group[group] = unit
        owner = unit_of_group[a_group[left]]
        n_pairs = np.bincount(owner, minlength=len(units))
        n_links = np.bincount(owner, weights=times, minlength=len(units)).astype(np.int64)

        # written out: ids of a, a bar, ids of b; a semicolon between groups
        shown = np.lexsort((np.arange(len(ids)), kinds, group))
        g, k = group[shown], kinds[shown]
        mark = np.where(np.diff(g, prepend=-1) != 0, ";", np.where(np.diff(k, prepend=0) != 0, "|", ",")).tolist()
        written = list(map(add, mark, map(str, ids[shown].tolist())))
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        self.groups += ["".join(written[x:y])[1:] for x, y in zip(cuts, cuts[1:])]

        start = len(self.pairs) + np.cumsum(n_pairs) - n_pairs
        self.facts = np.concatenate([self.facts, np.stack([n_a, n_b, n_groups, n_links, start, n_pairs], axis=1)])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
        self.exact = np.concatenate([self.exact, exact])
        known = len(self)
        self.update((u, known + i) for i, u in enumerate(units))

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """Per text its counts, its groups written out, and its distinct linked pairs with how often each is linked."""
        if len(self) > self.room:
            self.forget()
        units = [_UNIT.findall(" " + t) if t else [] for t in texts]
        new = list(dict.fromkeys(u for u in set().union(*units) if u not in self))
        for at in range(0, len(new), 20_000):
            self.learn(new[at : at + 20_000])
        numbers = [np.fromiter(map(self.__getitem__, u), np.int64, len(u)) for u in units]
        numbers = [n if self.exact[n].all() else n[:0] for n in numbers]
        sizes = np.array([len(n) for n in numbers], np.int64)
        flat, text = np.concatenate(numbers) if numbers else np.zeros(0, np.int64), np.repeat(np.arange(len(texts)), sizes)
        facts = self.facts[flat]
        sums = [np.bincount(text, weights=facts[:, i], minlength=len(texts)).astype(np.int64) for i in range(4)]
        where = _ranges(facts[:, 4], facts[:, 5])
        span = len(self.a_bytes) * self.width
        keys = np.repeat(text, facts[:, 5]) * span + self.pairs[where]
        order = np.argsort(keys)
        keys, times = keys[order], self.times[where][order]
        heads = np.flatnonzero(np.diff(keys, prepend=-1))
        per_text = np.bincount(keys[heads] // span, minlength=len(texts)) if len(keys) else np.zeros(len(texts), np.int64)
        codes = keys[heads] % span
        return {
            "counts": sums,
            "groups": [";".join(map(self.groups.__getitem__, n.tolist())) for n in numbers],
            "offsets": np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32),
            "pairs": codes // self.width << 32 | codes % self.width,
            "times": np.add.reduceat(times, heads) if len(heads) else times,
        }


@lru_cache(maxsize=2)
def unit_aligner(a: str, b: str) -> UnitAligner:
    """The aligner of this Python worker for two vocabulary files."""
    return UnitAligner(a, b)


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Align the tokens of every row's text under the tokenizers ``a`` and ``b``.

    One row per row of ``docs``: ``doc_id``; the numbers of tokens, groups and
    links; ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the distinct
    linked ids as one number each (the first in its upper 32 bits), and ``times``, how often each is linked.
    ``block`` numbers the rows that were aligned together.  Texts that are null,
    empty or not kept byte for byte by a tokenizer have no tokens.  Ids may be
    null or repeated, and columns other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in (s for batch in batches for s in slices(batch)):
            found = unit_aligner(a, b).align(batch.column("text").to_pylist())
            lists = [pa.ListArray.from_arrays(pa.array(found["offsets"]), pa.array(found[n])) for n in ("pairs", "times")]
            counts = [pa.array(c) for c in found["counts"]]
            same = pa.array(np.full(len(batch), block, np.int64))
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "pairs", "times"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(found["groups"], pa.string()), same, *lists], names=names)
            block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Weigh each row's links by the number of rows that hold the same pair of ids.

    ``aligned`` comes from ``align_tokens``, with ``groups`` replaced as the
    caller likes.  Adds ``n_best``, the links whose count is the highest of their first id, and
    ``count_sum``, the sum of counts over all links.

    Counts are gathered per block of rows before they are shuffled, and come
    back per block, so a pair that every text holds costs one row a block.
    """
    aligned = save_shared(aligned, "aligned-tokens")
    held = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("rows"))
    held = save_shared(held, "linked-pairs")
    highest = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = held.groupBy("pair").agg(F.sum("rows").alias("total")).select("pair", "total", (F.col("total") == highest).alias("best"))
    known = held.select("block", "pair").join(totals, "pair")
    kept = [f for f in aligned.schema.fields if f.name not in ("block", "pairs", "times")]
    names = [f.name for f in kept]

    def weigh(rows: pa.Table, known: pa.Table) -> pa.Table:
        pair, total, best = (known.column(n).to_numpy() for n in ("pair", "total", "best"))
        order = np.argsort(pair)
        rows = rows.combine_chunks()
        sizes = rows.column("pairs").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(rows)), sizes)
        at = order[np.searchsorted(pair, rows.column("pairs").combine_chunks().flatten().to_numpy(), sorter=order)] if len(pair) else row
        times = rows.column("times").combine_chunks().flatten().to_numpy()
        # integer sums, exact at any size
        n_best, count_sum = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        np.add.at(n_best, row, times * best[at])
        np.add.at(count_sum, row, times * total[at])
        return rows.select(names).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(weigh, schema)
