"""Score text quality with a byte-level convolutional network written in numpy.

A text is cut into overlapping chunks of 16 bytes, one every 8 bytes, that
cover it whole.  Learned filters over learned byte vectors give each chunk its
activations; the highest of each filter over the text are combined into one
probability.  Only the largest activations matter, so a text's length costs
time but no memory: long texts are scored piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.words import slices

HALF = 8
PAD = 256
# A document is kept when its score is at least this.
KEEP_FROM = 0.3


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Half-chunks of all texts as rows of byte codes, and each text's first row; every text has at least two."""
    counts = [max(2, -(-len(t) // HALF)) for t in texts]
    codes = np.full(sum(counts) * HALF, PAD, np.int16)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64) if texts else np.zeros(0, np.int64)
    for t, s in zip(texts, starts):
        codes[s * HALF : s * HALF + len(t)] = np.frombuffer(t, np.uint8)
    return codes.reshape(-1, HALF), starts


@dataclass
class ByteConvNet:
    """Byte vectors, filters with a bias each, and the two layers that combine their maxima."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    mixing: np.ndarray
    mixing_bias: np.ndarray
    combine: np.ndarray
    offset: np.ndarray

    @classmethod
    def random(cls, filters: int = 32, size: int = 8, seed: int = 7) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        width = 2 * HALF * size
        zero = lambda n: np.zeros(n, np.float32)
        return cls(draw(PAD + 1, size, scale=0.5), draw(width, filters, scale=(2 / width) ** 0.5), zero(filters), draw(filters, filters, scale=(2 / filters) ** 0.5), zero(filters), draw(filters, scale=0.2), zero(1))

    def activations(self, codes: np.ndarray) -> np.ndarray:
        """Each chunk's filter responses; chunk i is made of the half-chunks i and i + 1."""
        half = len(self.filters) // 2
        rows = self.vectors[codes].reshape(len(codes), -1)
        return rows[:-1] @ self.filters[:half] + rows[1:] @ self.filters[half:] + self.bias

    def maxima(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        responses = self.activations(codes)
        responses[starts[1:] - 1] = -np.inf  # chunks that would reach into the next text
        return np.maximum.reduceat(responses, starts, axis=0), responses

    def score(self, texts: list[bytes], piece: int = 1 << 19) -> np.ndarray:
        """The probability of good quality of each whole text."""
        best = []
        for text in texts if any(len(t) > piece for t in texts) else []:
            cuts = range(0, max(1, len(text) - HALF), piece)  # pieces share a half-chunk
            best.append(np.max([self.maxima(*_blocks([text[c : c + piece + HALF]]))[0][0] for c in cuts], axis=0))
        pooled = np.array(best) if best else self.maxima(*_blocks(texts))[0] if texts else np.zeros((0, len(self.bias)))
        return self._combined(pooled)[1].astype(np.float64)

    def _combined(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = np.maximum(pooled, 0) @ self.mixing + self.mixing_bias
        return mixed, 1 / (1 + np.exp(-np.clip(np.maximum(mixed, 0) @ self.combine + self.offset[0], -60, 60)))

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 1500, batch: int = 64, rate: float = 0.004, seed: int = 11) -> None:
        """Train by Adam on the log loss; only the chunk with a filter's maximum passes a gradient."""
        rng, names, step = np.random.default_rng(seed), ("vectors", "filters", "bias", "mixing", "mixing_bias", "combine", "offset"), 0
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        while step < steps:
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                codes, starts = _blocks([texts[i] for i in some])
                pooled, responses = self.maxima(codes, starts)
                mixed, chance = self._combined(pooled)
                error = (chance - labels[some]) / len(some)
                to_mixed = error[:, None] * self.combine * (mixed > 0)
                back = ((to_mixed @ self.mixing.T) * (pooled > 0)).astype(np.float32)
                ends = [*starts[1:], len(responses)]
                where = np.array([a + responses[a:b].argmax(0) for a, b in zip(starts, ends)])
                chunks = np.concatenate([codes[where], codes[where + 1]], axis=2)
                inputs = self.vectors[chunks].reshape(*where.shape, -1)
                grads = {
                    "combine": np.maximum(mixed, 0).T @ error,
                    "mixing": np.maximum(pooled, 0).T @ to_mixed,
                    "mixing_bias": to_mixed.sum(0),
                    "offset": error.sum(keepdims=True),
                    "bias": back.sum(0),
                    "filters": np.einsum("df,dfw->wf", back, inputs),
                    "vectors": np.zeros_like(self.vectors),
                }
                to_inputs = (back[:, :, None] * self.filters.T[None]).reshape(-1, self.vectors.shape[1])
                np.add.at(grads["vectors"], chunks.reshape(-1), to_inputs)
                step += 1
                pace = rate * max(0.1, 1 - step / steps)
                for n in names:
                    first[n] = 0.9 * first[n] + 0.1 * grads[n]
                    second[n] = 0.99 * second[n] + 0.01 * grads[n] ** 2
                    value = getattr(self, n)
                    value -= pace * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-8)


def held_out(doc_id: str = "doc_id", remainder: int = 0) -> Column:
    """Whether a document's checksum puts it among the fifth that no fit may use."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == remainder


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, sample_bytes: int = 16384) -> ByteConvNet:
    """Fit the network on labelled documents outside the held-out fifth.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their
    ids, and of longer texts a stretch of ``sample_bytes`` at a hashed place;
    both bound what the driver holds.  Without labelled rows the network stays
    neutral: every score is one half.
    """
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = chosen.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    spare = F.greatest(F.octet_length("text") - sample_bytes, F.lit(0)) + 1
    stretch = F.substring(data, 1 + F.pmod(F.xxhash64("doc_id"), spare).cast("int"), F.lit(sample_bytes))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", F.coalesce(stretch, data).alias("data"))
    rows = sorted(rows.collect(), key=lambda r: (r["doc_id"], r["quality"], bytes(r["data"])))
    network = ByteConvNet.random()
    if rows:
        network.fit([bytes(r["data"]) for r in rows], np.array([r["quality"] for r in rows], np.float32))
    else:
        network.combine[:] = 0
    return network


def score_quality(docs: DataFrame, network: ByteConvNet) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every row of ``docs``.

    Null and empty texts are scored as empty.  Columns other than ``doc_id`` and
    ``text`` are ignored, and repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, limit=1 << 20)):
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(network.score(texts), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, network: ByteConvNet, least: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, limit=1 << 20)):
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(network.score(texts) >= least))

    return docs.mapInArrow(run, docs.schema)
