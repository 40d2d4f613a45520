"""Turn a raw document table into packed training sequences.

Each stage takes ``(spark, docs, root)``, works on every document that the
stage before it kept, and returns a DataFrame that is written as Parquet before
the next stage reads it.  All stages but the last keep the columns of the
documents; ``root`` is the folder with the tables that a stage needs besides.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.leaks import find_leaks
from cadastra.llm.near_duplicates import near_duplicates
from cadastra.llm.packing import pack_documents
from cadastra.llm.quality import fit_quality, keep_good
from cadastra.llm.secrets import redact
from cadastra.session import save_shared
from cadastra.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network accepts."""
    return keep_good(docs, fit_quality(docs, read_table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by numbers of their own, so ids may be repeated or missing.
    """
    rows = save_shared(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items."""
    leaked = find_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of every secret and ``n_chars`` to match."""
    masked = redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = save_shared(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
