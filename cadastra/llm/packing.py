"""Pack documents into fixed-length training sequences by column generation.

Packing is a cutting-stock problem over a histogram.  Each document is cut
into full sequences and one tail shorter than a sequence.  A linear program
chooses how often to use each pattern (a multiset of tail lengths that fills a
sequence exactly); a knapsack dynamic program prices new patterns from the
program's dual values.  Whole repetitions of the patterns are assigned to the
documents ranked within each tail length.  Lengths are rounded down to a
multiple of a sixty-fourth of the sequence; the few tokens beyond it and the
tails left over are laid end to end and cut at sequence boundaries.  The last
partial sequence is cut at powers of two, which need no padding.

Only the histogram, which has one entry per possible length, reaches the
driver; documents stay in Spark throughout.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.words import slices, token_ids
from cadastra.session import save_shared

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cheapest_fill(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every size up to ``capacity``, the least total price of lengths that sum to it, and the last length used.

    Sizes that no combination reaches have an infinite price.
    """
    best, last = np.full(capacity + 1, np.inf), np.zeros(capacity + 1, np.int64)
    best[0] = 0
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for size in range(1, capacity + 1):
        n = fits[size]
        if n:
            total = best[size - lengths[:n]] + prices[:n]
            at = total.argmin()
            best[size], last[size] = total[at], at
    return best, last


def fill_patterns(demand: dict[int, int], capacity: int, tolerance: float = 0.002) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths that fill ``capacity`` exactly, and how often to use each.

    Solves the linear program "fill as many sequences as the demand allows" by
    the revised simplex method with generated columns, until the dual bound
    shows it within ``tolerance`` of the optimum, then rounds down and repeats
    patterns while the remaining demand covers them.
    """
    lengths = np.array(sorted(k for k, n in demand.items() if n > 0 and 0 < k < capacity), np.int64)
    if not len(lengths):
        return []
    m, left = len(lengths), np.array([demand[int(k)] for k in lengths], np.int64)
    # a tiny, distinct addition to each demand keeps the simplex method from cycling
    level = left + 1e-6 * (1 + np.arange(m) / m)
    inverse, cost, basis = np.eye(m), np.zeros(m), [None] * m
    pool = np.zeros((0, m))
    while True:
        prices = cost @ inverse
        gain = 1 - pool @ prices if len(pool) else np.zeros(0)
        unused = int(prices.argmin())  # a negative price: leave some of this length unpacked instead
        if prices[unused] < -1e-7:
            enters, worth = np.eye(1, m, unused)[0], 0
        elif not len(gain) or gain.max() < 1e-7:
            prices = np.maximum(prices, 0)
            best, last = cheapest_fill(prices, lengths, capacity)
            # the dual prices scaled to satisfy every pattern bound the optimum from above
            if best[capacity] > 1 - 1e-7 or best[capacity] > 0 and prices @ left / best[capacity] <= (cost @ level) * (1 + tolerance) + 1:
                break
            through = best[capacity - lengths] + prices
            columns = []
            for first in np.argsort(through, kind="stable")[:64]:
                if through[first] > 1 - 1e-7:
                    break
                column, size = np.zeros(m), capacity - int(lengths[first])
                column[first] = 1
                while size:
                    column[last[size]] += 1
                    size -= int(lengths[last[size]])
                columns.append(column)
            pool = np.unique(np.array(columns), axis=0)
            continue
        else:
            enters, worth = pool[gain.argmax()], 1
        direction = inverse @ enters
        rising = direction > 1e-9
        ratios = np.full(m, np.inf)
        ratios[rising] = level[rising] / direction[rising]
        out = int(ratios.argmin())
        step = ratios[out]
        level -= step * direction
        level[out] = step
        np.maximum(level, 0, out=level)
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
        cost[out], basis[out] = worth, enters if worth else None
    chosen: list[tuple[dict[int, int], int]] = []
    order = sorted((i for i in range(m) if basis[i] is not None), key=lambda i: -(level[i] % 1))
    for rounded in (True, False):
        for i in order:
            need = basis[i].astype(np.int64)
            used = need > 0
            times = int((left[used] // need[used]).min())
            if rounded:
                times = min(times, int(level[i] + 1e-4))
            if times:
                left -= times * need
                chosen.append(({int(k): int(n) for k, n in zip(lengths[used], need[used])}, times))
    return chosen


@dataclass
class Plan:
    """Where the documents of each tail length go, by their rank within that length.

    Patterns are made of tail lengths rounded down to a multiple of ``grain``.
    What a tail has beyond that multiple, and every tail that no pattern takes,
    lies on one axis of loose tokens that is cut into sequences.  Positions on
    the axis follow from the histogram, so any document's place is computed
    from its length and rank alone.
    """

    capacity: int
    grain: int
    tails: dict[int, tuple[int, int]] = field(default_factory=dict)
    bodies: dict[int, tuple[int, int]] = field(default_factory=dict)
    slots: dict[int, tuple[np.ndarray, ...]] = field(default_factory=dict)
    first_loose: int = 0
    loose_tokens: int = 0

    @classmethod
    def of(cls, demand: dict[int, int], capacity: int) -> Plan:
        """The plan for ``demand`` tails of each length, all shorter than ``capacity``."""
        grain = next(g for g in range(max(1, capacity // 64), 0, -1) if capacity % g == 0)
        plan, rounded = cls(capacity, grain), Counter()
        for length in sorted(demand):
            plan.tails[length] = (rounded[length // grain], plan.loose_tokens)
            rounded[length // grain] += demand[length]
            plan.loose_tokens += demand[length] * (length % grain)
        taken, parts = Counter(), {k: [] for k in rounded}
        for pattern, times in fill_patterns(rounded, capacity // grain):
            offset = 0
            for size, per in pattern.items():
                parts[size].append((taken[size], per, plan.first_loose, offset))
                taken[size] += per * times
                offset += per * size * grain
            plan.first_loose += times
        for size in rounded:
            plan.slots[size] = tuple(np.array(x, np.int64) for x in zip(*parts[size]))
            plan.bodies[size] = (taken[size], plan.loose_tokens)
            plan.loose_tokens += (rounded[size] - taken[size]) * size * grain
        return plan

    def places(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """(sequence, offset, tokens) of each piece, in order, of the tail with this length and rank."""
        size, crumb = divmod(length, self.grain)
        earlier, crumbs = self.tails[length]
        place = earlier + rank
        first, loose = self.bodies[size]
        if place < first:
            starts, per, sequence, offset = self.slots[size]
            i = int(np.searchsorted(starts, place, side="right")) - 1
            turn, slot = divmod(place - int(starts[i]), int(per[i]))
            body = [(int(sequence[i]) + turn, int(offset[i]) + slot * size * self.grain, size * self.grain)]
        else:
            body = self._along(loose + (place - first) * size * self.grain, size * self.grain)
        return body + self._along(crumbs + rank * crumb, crumb)

    def _along(self, at: int, tokens: int) -> list[tuple[int, int, int]]:
        """The pieces of a run of loose tokens, cut where sequences end."""
        end, found = at + tokens, []
        whole = self.loose_tokens // self.capacity * self.capacity
        while at < end:
            block = at // self.capacity
            begin, size, sequence = block * self.capacity, self.capacity, self.first_loose + block
            while begin >= whole:  # the last block: its largest power of two, then the next
                size = 1 << ((self.loose_tokens - begin).bit_length() - 1)
                if at < begin + size:
                    break
                begin, sequence = begin + size, sequence + 1
            taken = min(end, begin + size) - at
            found.append((sequence, at - begin, taken))
            at += taken
        return found


def _cut(tokenizer: str, end_id: int, capacity: int):
    """Documents to full sequences and tails, each tail with its rank of that length within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, full = TaskContext.get().partitionId(), np.zeros(capacity, np.int64), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in (s for b in batches for s in slices(b)):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text").to_pylist(), tokenizer)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    if length == capacity:
                        rank, full = full, full + 1
                    else:
                        rank = int(seen[length])
                        seen[length] += 1
                    rows.append((doc, start, length, total, part, rank, ids[4 * start : 4 * (start + length)]))
            kinds = [pa.int64()] * 6 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * 7
            names = ["doc_id", "start", "length", "doc_tokens", "part", "rank", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def _place(plan: Plan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                done = 0
                for sequence, offset, taken in plan.places(r["length"], r["before"] + r["rank"]):
                    rows.append((r["doc_id"], r["start"] + done, taken, r["doc_tokens"], sequence, offset, r["ids"][4 * done : 4 * (done + taken)]))
                    done += taken
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents, placed in sequences of ``capacity`` tokens without padding.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Each row
    is a document of its own, also where ids or texts repeat.  A null or empty
    text is packed as its end token alone; an empty table gives no rows.  The
    result has one row per piece: ``doc_id``, ``start`` (token position in the
    document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (position
    in the sequence) and ``ids`` (little-endian 32-bit token ids).
    """
    cut = save_shared(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _cut(tokenizer, end_id, capacity),
            "doc_id long, start long, length long, doc_tokens long, part long, rank long, ids binary",
        ),
        "cut-documents",
    )
    tails = cut.where(F.col("length") < capacity)
    counts = tails.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    demand = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed = tails.join(before, ["part", "length"]).mapInArrow(_place(Plan.of(demand, capacity)), _PIECES)
    # full sequences are numbered within their task, above every number that the plan gives out
    numbered = (F.col("part") + 1) * F.lit(1 << 33) + F.col("rank")
    full = cut.where(F.col("length") == capacity).select(
        "doc_id", "start", "length", "doc_tokens", numbered.alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids"
    )
    return full.unionByName(placed)
