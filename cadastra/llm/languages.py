"""Identify the language of texts with a byte-level convolutional network written in numpy.

A text is cut into windows of fixed length that cover it whole.  Filters of
several widths run over the window's bytes; the highest response of each filter
goes to a softmax over the languages.  A text's language is the one with the
highest mean probability over its windows, each weighed by the bytes it adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.words import slices

WINDOW = 128
WIDTHS = (2, 3, 4, 5)
PAD = 256
UNDETERMINED = "und"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts as rows of byte codes, the text of each, and how many of its bytes count.

    The last window of a longer text reaches back, so that it is full as well;
    only the bytes that no window before it has count.
    """
    codes, owner, share = [], [], []
    for i, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8).astype(np.int16)
        whole, rest = divmod(len(data), WINDOW)
        parts = [data[: whole * WINDOW].reshape(-1, WINDOW)]
        if rest:
            parts.append((data[-WINDOW:] if whole else np.pad(data, (0, WINDOW - rest), constant_values=PAD))[None])
        codes += parts
        owner += [i] * (whole + (rest > 0))
        share += [WINDOW] * whole + [rest] * (rest > 0)
    return np.concatenate(codes) if codes else np.zeros((0, WINDOW), np.int16), np.array(owner, np.int64), np.array(share, np.float64)


@dataclass
class LanguageNet:
    """Byte vectors, filters of every width (shorter ones end in zeros), and the softmax layer."""

    languages: list[str]
    size: int = 8
    filters: int = 16
    seed: int = 5
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng, n = np.random.default_rng(self.seed), self.filters * len(WIDTHS)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        # a filter of width w sees the first w of the widest filter's bytes
        self.seen = np.repeat(np.arange(WIDTHS[-1])[:, None] < np.repeat(WIDTHS, self.filters), self.size, axis=0).astype(np.float32)
        self.weights = {
            "vectors": draw(PAD + 1, self.size, scale=0.5),
            "filters": draw(WIDTHS[-1] * self.size, n, scale=0.2) * self.seen,
            "bias": np.zeros(n, np.float32),
            "mixing": draw(n, len(self.languages), scale=0.1),
            "offset": np.zeros(len(self.languages), np.float32),
        }

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response in every window, and where it begins."""
        inputs = self._inputs(codes)
        responses = (inputs @ self.weights["filters"]).reshape(len(codes), -1, self.filters * len(WIDTHS))
        return responses.max(axis=1) + self.weights["bias"], responses

    def _inputs(self, codes: np.ndarray) -> np.ndarray:
        """The vectors of every run of bytes that the widest filter sees, padded after the window's end."""
        ends = np.pad(codes, ((0, 0), (0, WIDTHS[-1] - 1)), constant_values=PAD)
        vectors = self.weights["vectors"][ends].reshape(len(codes), -1)
        runs = np.lib.stride_tricks.sliding_window_view(vectors, WIDTHS[-1] * self.size, axis=1)[:, :: self.size]
        return runs.reshape(-1, WIDTHS[-1] * self.size)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights["mixing"] + self.weights["offset"]
        powers = np.exp(scores - scores.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def probabilities(self, texts: list[bytes], batch: int = 256) -> np.ndarray:
        """The probability of every language for each whole text; an empty text has none."""
        codes, owner, share = windows(texts if self.languages else [])
        parts = [self._softmax(self._pooled(codes[at : at + batch])[0]) for at in range(0, len(codes), batch)]
        sums = np.zeros((len(texts), len(self.languages)))
        np.add.at(sums, owner, np.concatenate(parts) * share[:, None] if parts else sums[:0])
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-12)

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.01) -> None:
        """Train by Adam on the log loss of single windows, drawn from all windows of the texts."""
        codes, owner, _ = windows(texts)
        rng, moments = np.random.default_rng(self.seed), {n: (np.zeros_like(v), np.zeros_like(v)) for n, v in self.weights.items()}
        for step in range(1, steps + 1 if len(codes) else 1):
            some = rng.integers(0, len(codes), batch)
            pooled, responses = self._pooled(codes[some])
            where = responses.argmax(axis=1)
            error = self._softmax(pooled)
            error[np.arange(batch), labels[owner[some]]] -= 1
            error /= batch
            back = (error @ self.weights["mixing"].T) * (pooled > 0)
            ends = np.pad(codes[some], ((0, 0), (0, WIDTHS[-1] - 1)), constant_values=PAD)
            chosen = ends[np.arange(batch)[:, None, None], where[:, :, None] + np.arange(WIDTHS[-1])]
            inputs = self.weights["vectors"][chosen].reshape(batch, back.shape[1], -1)
            to_vectors = np.zeros_like(self.weights["vectors"])
            np.add.at(to_vectors, chosen.reshape(-1), (back[:, :, None] * self.weights["filters"].T).reshape(-1, self.size))
            grads = {
                "vectors": to_vectors,
                "filters": np.einsum("bf,bfw->wf", back, inputs) * self.seen,
                "bias": back.sum(axis=0),
                "mixing": np.maximum(pooled, 0).T @ error,
                "offset": error.sum(axis=0),
            }
            pace = rate * (1 - 0.9 * step / steps)
            for name, value in self.weights.items():
                first, second = moments[name]
                first += 0.1 * (grads[name] - first)
                second += 0.01 * (grads[name] ** 2 - second)
                value -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)


def fit_languages(docs: DataFrame, per_language: int = 1000) -> LanguageNet:
    """Fit the network on whole labelled texts, at most ``per_language`` distinct ones of each language.

    Rows without a language or text are left out.  The sample is chosen by a
    hash of the texts and bounds what the driver holds.
    """
    known = docs.select("lang", "text", F.xxhash64("text").alias("hash")).where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    # the lowest hashes of each language, first within parts of it, so that no task ranks all of a common language
    lowest = lambda rows, *by: rows.withColumn("place", F.row_number().over(Window.partitionBy("lang", *by).orderBy("hash"))).where(F.col("place") <= per_language)
    chosen = lowest(lowest(known.select("lang", "hash").distinct(), F.pmod("hash", F.lit(256))))
    rows = known.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "place", "text").collect()
    rows.sort(key=lambda r: (r["lang"], r["place"]))
    names = sorted({r["lang"] for r in rows})
    network = LanguageNet(names)
    network.fit([r["text"].encode("utf-8", "replace") for r in rows], np.array([names.index(r["lang"]) for r in rows], np.int64))
    return network


def find_languages(docs: DataFrame, network: LanguageNet) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the language's probability, of every row of ``docs``.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts if the network knows no language.  Ids may be null or repeated, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNDETERMINED], object)
        for batch in (s for b in batches for s in slices(b, limit=1 << 20)):
            text = batch.column("text").fill_null("")
            lettered = pc.match_substring_regex(text, r"\pL").to_numpy(zero_copy_only=False)
            found = network.probabilities([t.encode("utf-8", "replace") for t in text.to_pylist()])
            known = lettered & bool(network.languages)
            best = np.where(known, found.argmax(axis=1) if found.shape[1] else 0, len(network.languages))
            score = np.where(known, found.max(axis=1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
