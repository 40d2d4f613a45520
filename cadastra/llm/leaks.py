"""Find benchmark items in documents by shared words and word-level checks.

A document holds an item if the longest common subsequence of words of the item
and a stretch of the document covers most of the item, or, for paraphrases, a
good part of it together with the item's answer, its last sentence.  Such a
stretch has at least half of the item's words, so it also has some of those that
are rarest in the texts at hand.  Only stretches with enough of these are
compared, which leaves out no leak: a stretch without them cannot reach the
shares asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.words import slices, word_hashes

STEP = 16
# Longest items, in words, that are sought in stretches of four, five and six steps.
SPANS = ((24, 4), (40, 5), (60, 6))
LONGEST_PART = 60


def _tiles(starts: np.ndarray, length: int) -> np.ndarray:
    """First words of consecutive runs of ``length`` words within each text."""
    number = -(-np.diff(starts) // length)
    return np.repeat(starts[:-1], number) + length * (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number))


@dataclass
class Items:
    """Parts of benchmark items of at most 60 words, ready for comparison.

    ``word``, ``part`` and ``times`` tell how often each part has each of its
    words, numbered as in ``vocabulary``.
    """

    ids: np.ndarray
    length: np.ndarray
    keys: np.ndarray
    masks: np.ndarray
    answers: np.ndarray
    vocabulary: np.ndarray
    word: np.ndarray
    part: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Items:
        ids, length, answers, found = [], [], [], []
        for item, text in rows:
            sentences = [s for s in text.replace("\n", " ").split(". ") if s.strip()]
            last = int(np.diff(word_hashes(sentences[-1:])[1])[0]) if sentences else 0
            words, _ = word_hashes([text])
            parts = max(1, -(-len(words) // LONGEST_PART))
            for part in np.array_split(np.arange(len(words)), parts):
                if len(part) >= 5:
                    tail = int((part >= len(words) - last).sum())
                    answers.append(((1 << tail) - 1) << (len(part) - tail))
                    ids.append(item)
                    length.append(len(part))
                    found.append(words[part])
        length = np.array(length, np.int64)
        vocabulary, word = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_inverse=True)
        bit = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
        pairs, which, times = np.unique(np.repeat(np.arange(len(ids)), length) * len(vocabulary) + word, return_inverse=True, return_counts=True)
        part, word = np.divmod(pairs, max(1, len(vocabulary)))
        masks = np.zeros(len(pairs), np.uint64)
        np.bitwise_or.at(masks, which, np.uint64(1) << bit.astype(np.uint64))
        keys = cls.key(vocabulary[word], part)
        order = np.argsort(keys)
        return cls(np.array(ids, np.int64), length, keys[order], masks[order], np.array(answers, np.uint64), vocabulary, word, part, times)

    @staticmethod
    def key(words: np.ndarray, item: np.ndarray) -> np.ndarray:
        return (words ^ (item.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)

    def common(self, words: np.ndarray, first: np.ndarray, last: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of each item, and of its answer, in its longest common subsequence with words ``first`` to ``last``.

        One bit per word of the item follows all pairs at once.
        """
        state = np.full(len(item), ~np.uint64(0))
        for step in range(int((last - first).max()) if len(item) else 0):
            at = np.flatnonzero(first + step < last)
            key = self.key(words[first[at] + step], item[at])
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            mask = np.where(self.keys[place] == key, self.masks[place], np.uint64(0))
            both = state[at] & mask
            state[at] = (state[at] + both) | (state[at] - both)
        inside = (np.uint64(1) << self.length[item].astype(np.uint64)) - np.uint64(1)
        matched = ~state & inside
        answer = self.answers[item]
        share = np.bitwise_count(matched & answer) / np.maximum(np.bitwise_count(answer), 1)
        return np.bitwise_count(matched) / self.length[item], share

    def candidates(self, words: np.ndarray, first: np.ndarray, text: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Stretches, by their first step, and parts that may have a share of ``least`` of their words in common.

        ``first`` holds the first word of every step, ``text`` its text.  Of a
        part's words, the rarest are looked up, so many that a third of the words needed
        must be among them.
        """
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[place] == words)
        step = np.searchsorted(first, known, side="right") - 1
        step, word = np.divmod(np.unique(step * len(self.vocabulary) + place[known]), len(self.vocabulary))
        needed = np.maximum(1, np.ceil(least * self.length - 1e-9)).astype(np.int64)
        enough = (needed + 2) // 3
        order = np.lexsort((np.bincount(word, minlength=len(self.vocabulary))[self.word], self.part))
        before = np.cumsum(self.times[order]) - self.times[order] - (np.cumsum(self.length) - self.length)[self.part[order]]
        sought = order[before < (self.length - needed + enough)[self.part[order]]]
        sought = sought[np.argsort(self.word[sought], kind="stable")]
        begin = np.searchsorted(self.word[sought], np.arange(len(self.vocabulary) + 1))
        number = np.diff(begin)[word]
        entry = sought[np.arange(number.sum()) - np.repeat(np.cumsum(number) - number - begin[word], number)]
        pairs, which = np.unique(self.part[entry] * len(first) + np.repeat(step, number), return_inverse=True)
        shared = np.bincount(which, self.times[entry], len(pairs))
        part, step = np.divmod(pairs, len(first))
        spans = np.array([span for _, span in SPANS])[np.searchsorted([longest for longest, _ in SPANS], self.length)]
        keys, counts = [], []
        for back in range(max(span for _, span in SPANS)):
            start = step - back
            some = (back < spans[part]) & (start >= 0) & (text[start] == text[step])
            keys.append(pairs[some] - back)
            counts.append(shared[some])
        stretches, which = np.unique(np.concatenate(keys), return_inverse=True)
        part, start = np.divmod(stretches, len(first))
        likely = np.bincount(which, np.concatenate(counts), len(stretches)) >= enough[part]
        return start[likely], part[likely]


def _seek(shared, copied: float, paraphrased: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in (s for b in batches for s in slices(b, limit=2 << 20)):
            words, starts = word_hashes(batch.column("text").to_pylist())
            found = []
            if len(words) and len(items.ids):
                first = _tiles(starts, STEP)
                text = np.searchsorted(starts, first, side="right") - 1
                steps, parts = items.candidates(words, first, text, min(copied, paraphrased))
                for at in range(0, len(steps), 1 << 18):
                    row, part = steps[at : at + (1 << 18)], parts[at : at + (1 << 18)]
                    spans = np.array([span for _, span in SPANS])[np.searchsorted([longest for longest, _ in SPANS], items.length[part])]
                    end = np.minimum(first[row] + spans * STEP, starts[text[row] + 1])
                    share, answer = items.common(words, first[row], end, part)
                    leaked = (share >= copied) | (share >= paraphrased) & (answer >= 0.8)
                    found.append(pd.DataFrame({"text": text[row][leaked], "item_id": items.ids[part[leaked]], "overlap": share[leaked]}))
            best = pd.concat(found).groupby(["text", "item_id"], as_index=False)["overlap"].max() if found else pd.DataFrame({"text": [], "item_id": [], "overlap": []})
            docs = batch.column("doc_id").take(pa.array(best["text"].astype("int64")))
            columns = [docs, pa.array(best["item_id"].astype("int64")), pa.array(best["overlap"].astype(float))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "overlap"])

    return run


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, copied: float = 0.65, paraphrased: float = 0.5, block: int = 4096
) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id`` and ``overlap``, the share of the item's words found in order.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Items go in blocks of ``block`` to all
    tasks, one pass over the documents per block.  Null or empty texts, and
    items of fewer than five words, match nothing; parts of items over 60 words
    are sought one by one.  Repeated rows are reported as often as they occur.
    """
    schema = "doc_id long, item_id long, overlap double"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spark, found, rows = docs.sparkSession, [], []

    def search() -> None:
        shared = spark.sparkContext.broadcast(Items.of(rows))
        found.append(docs.mapInArrow(_seek(shared, copied, paraphrased), schema))

    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    for row in items.toLocalIterator():
        rows.append((row["item_id"], row["text"]))
        if len(rows) == block:
            search()
            rows = []
    if rows:
        search()
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
