"""Jobs over the corpus tables: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet dataset per table.  Tokenizer files are read from
``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names on the
driver and the executors alike.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import alignment, languages, leaks, manifest, near_duplicates, packing, quality, repeats, scoring, secrets, token_counts, top_k
from cadastra.sources.tables import read_table


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Documents packed into sequences of 1024 tokens: one row per piece, with a checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), _tokenizer(tokenizers, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their near-duplicate component; one document of each component is kept."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of the known forms, a digest of their places, and all places."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in secrets.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, from a network fitted outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted")
    )


def document_scores(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Log10 probability of every document under the corpus's own language model, beside that of word shares."""
    return scoring.score_documents(read_table(spark, root, "documents"), _tokenizer(tokenizers, "byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how common their linked ids are in the corpus."""
    a, b = _tokenizer(tokenizers, "byte_bpe_50k.json"), _tokenizer(tokenizers, "piece_bpe_32k.model")
    aligned = alignment.align_tokens(read_table(spark, root, "documents"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    linked = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a network fitted outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    found = languages.find_languages(docs, languages.fit_languages(docs.where(~quality.held_out())))
    return found.select("doc_id", quality.held_out().alias("held_out"), "lang_pred", "score")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proofs of all documents, and which of them still hold after some character counts were changed.

    Every seventh document by checksum is checked with its count one too high,
    which shows that the proofs catch a change in any column.
    """
    docs = read_table(spark, root, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    touched = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    found = manifest.leaf_digest(*(F.col(c) for c in columns)).alias("leaf")
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns]
    seen = F.when(touched, manifest.leaf_digest(*changed)).alias("seen")
    proofs = manifest.prove(docs.select("doc_id", "lang", found, seen), "lang", "doc_id")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = manifest.fold(F.coalesce("seen", "leaf"), F.col("path"))
    result = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products with other vectors, for every vector whose id is divisible by 100."""
    return top_k.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or paraphrased."""
    return leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps when passages of 50 bytes that an earlier document has are removed."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
