"""Count tokens of whole texts through a cache keyed by content.

The key is a digest of the text and of the tokenizer file, so a new tokenizer
version never meets old counts.  If the tokenizer itself makes white-space runs
one space, so does the key, and texts that differ only there share a count.  Only
distinct texts that the cache lacks are encoded; their counts are appended to
it as Parquet, where later calls find them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm import words
from cadastra.session import save_shared, shared_path

_CACHE = "tokenizer string, digest binary, n_tokens long"
_SPACES = "[\\t-\\r ]+"


def _joins_spaces(path: str) -> bool:
    """Whether the tokenizer's normaliser makes every run of ASCII white space one space."""
    from tokenizers import Tokenizer

    normalizer = Tokenizer.from_file(path).normalizer
    samples = [f"{a}x{a}{b}y{b}" for a in "\t\n\v\f\r " for b in "\t\n\v\f\r "]
    return normalizer is not None and all(normalizer.normalize_str(s) == normalizer.normalize_str(re.sub(_SPACES, " ", s)) for s in samples)


def _encode(path: str, version: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in words.slices(b)):
            counts = words.token_counts(batch.column("text").to_pylist(), path)
            columns = [pa.array([version] * len(counts), pa.string()), batch.column("digest"), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["tokenizer", "digest", "n_tokens"])

    return run


def _cached(docs: DataFrame, cache: str, version: str) -> DataFrame:
    spark = docs.sparkSession
    try:
        known = spark.read.schema(_CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], _CACHE)
    # two calls may have appended the same text at the same time
    return known.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``cache`` is the folder of the cache table; without one, the call starts a
    new cache in the session's shared folder.  Null texts count as empty and
    have no tokens.  Repeated texts and repeated ``doc_id`` are fine: every row
    gets the count of its own text.  Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    cache = cache or shared_path(docs.sparkSession, "token-counts")
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, _SPACES, " ") if _joins_spaces(tokenizer) else text, 256))
    docs = docs.select("doc_id", text.alias("text"), digest.alias("digest"))
    keys = save_shared(docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")
    # one row per missing text is found by its small key; only that row's text moves
    missing = keys.join(_cached(docs, cache, version), "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    chosen = missing.select(F.col("doc_id").alias("chosen_id"), F.col("digest").alias("chosen"))
    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("digest") == F.col("chosen")), "left_semi")
    texts.mapInArrow(_encode(tokenizer, version), _CACHE).write.mode("append").parquet(cache)
    return keys.join(_cached(docs, cache, version), "digest").select("doc_id", "n_bytes", "n_tokens")
