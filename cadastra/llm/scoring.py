"""Score texts with a language model learned from the corpus itself.

A causal self-attention model predicts subword ids in overlapping windows, and
word counts of all training documents correct it: the probability of a word is
a fixed mixture of its share in the corpus and of the product of its subwords'
probabilities, so words never seen still have one.

Counting and scoring read every document.  The attention weights are trained
where the documents are, by every task on its own share, and averaged; each
round uses another part of the training documents, and all rounds together use
every one of them once.  The most frequent words, up to a fixed
number, are known to every task; counts of all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.attention import AttentionModel, Vocabulary
from cadastra.llm.words import slices, word_ids
from cadastra.session import save_shared

END = b""  # stands for the end of a text among its words
LONGEST_SHARED_WORD = 64


def split_words(text: str | None) -> list[bytes]:
    """Words in UTF-8 with A-Z lowered, split at ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def held_out(doc_id: str = "doc_id", remainder: int = 1) -> Column:
    """Whether a document's checksum puts it among the fifth that the model does not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == remainder, F.lit(False))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    for batch in (s for b in batches for s in slices(b)):
        for text in batch.column("text").to_pylist():
            counts.update(split_words(text))
            counts[END] += 1
        if len(counts) > 300_000:
            yield rows()
            counts.clear()
    yield rows()


def _count_subwords(tokenizer: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            ids = word_ids(batch.column("word").to_pylist(), tokenizer, size)
            each = np.repeat(np.asarray(batch.column("n")), [len(i) // 4 for i in ids])
            total += np.bincount(np.frombuffer(b"".join(ids), "<u4"), each, size + 1).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "n"])

    return run


def _sequences(words: list[list[bytes]], tokenizer: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subword ids of all texts with their ends, subwords per word, and subwords per text."""
    pieces = word_ids([w for text in words for w in (*text, END)], tokenizer, size)
    per_word = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    per_text = np.add.reduceat(per_word, np.cumsum([0] + [len(t) + 1 for t in words[:-1]]))
    return np.frombuffer(b"".join(pieces), "<u4").astype(np.int64), per_word, per_text


def _train(model: AttentionModel, vocabulary: Vocabulary, tokenizer: str, size: int, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = 0
        for batch in (s for b in batches for s in slices(b, limit=1 << 20)):
            words = [split_words(t) for t in batch.column("text").to_pylist()]
            if words:
                ids, _, lengths = _sequences(words, tokenizer, size)
                model.train(vocabulary, ids, lengths, rate)
                trained += len(ids)
        if trained:
            weights = np.concatenate([model.weights[n].ravel() for n in model.NAMES]).astype("<f4").tobytes()
            columns = [pa.array([TaskContext.get().partitionId() % 32]), pa.array([float(trained)]), pa.array([weights], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "tokens", "weights"])

    return run


def _average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, tokens = 0.0, 0.0
    part = None
    for batch in batches:
        for part, n, weights in zip(batch["part"], batch["tokens"], batch["weights"]):
            total, tokens = total + n * np.frombuffer(weights, "<f4").astype(np.float64), tokens + n
    if part is not None:
        yield pd.DataFrame({"part": [part], "tokens": [tokens], "weights": [(total / tokens).astype("<f4").tobytes()]})


def fit_attention(docs: DataFrame, vocabulary: Vocabulary, tokenizer: str, size: int, rounds: int = 4) -> AttentionModel:
    """Train on every document once, in ``rounds`` parts chosen by a hash, each in as many tasks as there are partitions."""
    model = AttentionModel()
    for turn in range(rounds):
        chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        schema = "part long, tokens double, weights binary"
        local = chosen.mapInArrow(_train(model, vocabulary, tokenizer, size, 0.004 / (1 + 2 * turn)), schema)
        means = local.groupBy("part").applyInPandas(lambda group: next(_average(iter([group]))), schema).collect()
        if means:
            merged = next(_average(iter([pd.DataFrame([m.asDict() for m in sorted(means, key=lambda m: m["part"])])])))["weights"][0]
            flat, at = np.frombuffer(merged, "<f4"), 0
            for name in model.NAMES:
                shape = model.weights[name].shape
                model.weights[name] = flat[at : at + int(np.prod(shape))].reshape(shape).copy()
                at += int(np.prod(shape))
    return model


def _score(shared, tokenizer: str, size: int, train_tokens: int, types: int, trust: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocabulary, frequent = shared.value
        for batch in (s for b in batches for s in slices(b)):
            words = [split_words(t) for t in batch.column("text").to_pylist()]
            if not words:
                continue
            ids, per_word, per_text = _sequences(words, tokenizer, size)
            spelled = model.log_probabilities(vocabulary, ids, per_text) / np.log(10)
            spelled = np.add.reduceat(spelled, np.cumsum(per_word) - per_word)
            flat = [w for text in words for w in (*text, END)]
            count = np.fromiter(map(frequent.get, flat, repeat(-1)), np.int64, len(flat))
            rare, n = count < 0, np.maximum(count, 0)
            base = np.where(rare, 0, np.log10((n + 0.5) / (train_tokens + 0.5 * (types + 1))))
            with np.errstate(divide="ignore"):
                mixed = np.log10((1 - trust) * n / max(1, train_tokens) + trust * 10.0**spelled)
            mixed = np.where(rare, 0, np.where(n > 0, mixed, np.log10(trust) + spelled))
            lengths = np.array([len(t) + 1 for t in words])
            starts = np.cumsum(lengths) - lengths
            at = np.flatnonzero(rare)
            offsets = np.searchsorted(at, np.append(starts, len(flat))).astype(np.int32)
            values = [pa.array([flat[i] for i in at], pa.binary()), pa.array(spelled[at], pa.float64())]
            unknown = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(values, names=["word", "spelled"]))
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(np.add.reduceat((n > 0).astype(np.int64), starts))]
            columns += [pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(mixed, starts)), unknown]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    return run


def score_documents(docs: DataFrame, tokenizer: str, frequent_words: int = 1 << 18, trust: float = 0.3) -> DataFrame:
    """Language-model scores of every row of ``docs``, learned from the rows that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (smoothed word shares alone) and ``score``, both log10
    probabilities of the whole text.  ``trust`` is the attention model's part in
    the mixture.  Null and empty texts are an end alone.  Repeated rows are
    scored one by one; columns other than ``doc_id`` and ``text`` are ignored.
    Without training rows all counts are zero and the untrained model scores.
    """
    from tokenizers import Tokenizer

    size = Tokenizer.from_file(tokenizer).get_vocab_size()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    training = docs.where(~held_out())
    counts = save_shared(
        training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts"
    )
    train_tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    subwords = counts.mapInArrow(_count_subwords(tokenizer, size), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    subword_counts = np.zeros(size + 1)
    subword_counts[[r["id"] for r in subwords]] = [r["n"] for r in subwords]
    vocabulary = Vocabulary.of(subword_counts)
    model = fit_attention(training, vocabulary, tokenizer, size)
    top = counts.where(F.octet_length("word") <= LONGEST_SHARED_WORD).orderBy(F.desc("n"), "word").limit(frequent_words).collect()
    frequent = {bytes(r["word"]): r["n"] for r in top}
    frequent.setdefault(END, 0)
    shared = docs.sparkSession.sparkContext.broadcast((model, vocabulary, frequent))
    scored = docs.mapInArrow(
        _score(shared, tokenizer, size, train_tokens, types, trust),
        "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word:binary,spelled:double>>",
    )
    scored = save_shared(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    n = F.coalesce("n", F.lit(0))
    share = (1 - trust) * n / max(1, train_tokens) + trust * F.pow(F.lit(10.0), F.col("spelled"))
    rest = (
        scored.select("row", F.inline("rare"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum((n > 0).cast("long")).alias("more_known"),
            F.sum(F.log10((n + 0.5) / (train_tokens + 0.5 * (types + 1)))).alias("more_base"),
            F.sum(F.when(n > 0, F.log10(share)).otherwise(F.log10(F.lit(trust)) + F.col("spelled"))).alias("more_score"),
        )
    )
    whole = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", whole("n_known", "more_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        whole("base_score", "more_base"), whole("score", "more_score"),
    )
