"""Group near-duplicate documents by SuperMinHash signatures, banding and exact verification.

A document is its set of distinct word shingles.  SuperMinHash gives every
shingle one pseudo-random permutation of the signature's places and fills them
in that order, which correlates the places and so estimates similarity with
less variance than independent minima; places are final as soon as no later
rank can lower them, so long documents need few steps.  Documents that agree
on a band of places are candidates; every link is confirmed on full sets.

Documents with equal sets form a class with one representative, and only
representatives are compared.  The members of a bucket are first compared with
a few hubs, members that share most buckets with others, which joins most of a
large group at little cost for each copy.  Members that still stand in different
components are compared by their rarest shingles: two similar sets share one
so early in the order of rarity that enough common shingles can follow it.  That
holds for every pair above the similarity, so no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.components import components
from cadastra.llm.words import mix, slices, word_hashes
from cadastra.session import save_shared

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Hubs of a bucket.
HUBS = 4


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words; a shorter text is one run."""
    words, starts = word_hashes(texts)
    runs = words[: max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        runs = mix(runs * _STEP + words[k : k + len(runs)])
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole * _STEP + words[k : k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def super_minhash(elements: np.ndarray, places: int, block: int = 1 << 15) -> np.ndarray:
    """The SuperMinHash signature of a non-empty set of 64-bit hashes."""
    signature = np.full(places, np.inf)
    for at in range(0, len(elements), block):
        some = elements[at : at + block]
        rows = np.arange(len(some))
        order = np.tile(np.arange(places, dtype=np.uint16), (len(some), 1))
        for rank in range(places):
            if signature.max() < rank:  # no later rank can lower a place
                break
            draw = mix(some + np.array([rank + 1], np.uint64) * _STEP)
            other = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places - rank) >> np.uint64(32)).astype(np.int64)
            place = order[rows, other]
            order[rows, other] = order[:, rank]
            np.minimum.at(signature, place, rank + (draw >> np.uint64(32)) / 2.0**32)
    return signature


def _sign(width: int, bands: int, band_places: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            sizes, keys, rows = [], [], []
            for elements in shingle_sets(batch.column("text").to_pylist(), width):
                sizes.append(len(elements))
                keys.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest() if len(elements) else None)
                if len(elements):
                    bits = super_minhash(elements, bands * band_places).view(np.uint64).reshape(bands, band_places)
                    band = np.arange(1, bands + 1, dtype=np.uint64)
                    for k in range(band_places):
                        band = mix(band * _STEP + bits[:, k])
                    rows.append(band.view(np.int64))
                else:
                    rows.append(None)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "bands"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text").to_pylist(), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return run


def near_duplicates(
    docs: DataFrame, similarity: float = 0.75, width: int = 5, bands: int = 32, band_places: int = 4
) -> DataFrame:
    """Each document's near-duplicate component: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` has unique ``doc_id`` and ``text``; other columns are ignored.
    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``similarity``; ``component_id`` is the smallest ``doc_id`` that
    links reach, and ``kept`` marks that document.  Null, empty and wordless
    texts have no shingles and are linked with nothing.  A null ``doc_id`` can
    be named by no component: such a row is kept and its component is null.

    With the default bands a pair at similarity 0.75 is missed as a candidate
    with probability 5e-6, and more similar pairs less often.
    """
    percent = round(100 * similarity)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = save_shared(
        docs.mapInArrow(_sign(width, bands, band_places), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signed"
    )
    named = signed.where("doc_id is not null and set_key is not null")
    classes = save_shared(named.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "set-classes")
    members = named.join(classes, (named.set_key == classes.set_key) & (named.doc_id == classes.first_id), "left_semi")
    buckets = save_shared(members.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")), "buckets")
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    weights = buckets.join(sizes, "bucket").groupBy("doc_id").agg(F.sum("size").alias("weight"))
    sets = save_shared(
        docs.join(weights, "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id long, shingles array<long>"), "shingles"
    )
    members = save_shared(buckets.join(sizes.select("bucket"), "bucket").join(weights, "doc_id"), "bucket-members")
    central = F.max_by(F.struct("doc_id", "n"), F.struct("weight", -F.col("doc_id"))).alias("hub")
    hubs = members.groupBy("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))).agg(central)
    near_hubs = (
        members.join(hubs.select("bucket", F.col("hub.doc_id").alias("hub_id"), F.col("hub.n").alias("hub_n")), "bucket")
        .where((F.col("doc_id") != F.col("hub_id")) & (F.least("n", "hub_n") * 100 >= F.greatest("n", "hub_n") * percent))
        .select(F.least("doc_id", "hub_id").alias("a"), F.greatest("doc_id", "hub_id").alias("b"))
        .distinct()
    )
    links = save_shared(_linked(near_hubs, sets, percent), "hub-links")
    roots = components(links).withColumnRenamed("node", "doc_id")
    members = members.join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    divided = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = save_shared(members.join(divided, "bucket", "left_semi").select("doc_id", "n", "root").distinct(), "apart")
    roots = components(links.unionByName(_linked(_rare_pairs(apart, sets, percent), sets, percent)))
    roots = roots.select(F.col("node").alias("first_id"), "root")
    found = classes.join(roots, "first_id", "left").select("set_key", F.coalesce("root", "first_id").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _rare_pairs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs with different roots whose sets can be similar enough, judged by one common shingle each.

    Shingles are ordered by how many documents hold them.  ``rest`` counts the
    shingles of a document from one on that documents with other roots hold too;
    after the first that two documents share, no more than that can be common.
    """
    shingles = apart.join(sets, "doc_id").select("doc_id", "n", "root", F.explode("shingles").alias("shingle"))
    held = shingles.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("root").alias("low"), F.max("root").alias("high"))
    rest = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("docs"), F.desc("shingle")))
    early = shingles.join(held.where("low < high").select("shingle", "docs"), "shingle").withColumn("rest", rest)
    early = save_shared(early.where(F.col("rest") * 100 >= F.col("n") * percent).drop("docs"), "rare-shingles")
    # one side leaves out each shingle's most frequent root, so a large component is not compared with itself
    by_root = early.groupBy("shingle", "root").agg(F.count("*").alias("docs"))
    main = by_root.groupBy("shingle").agg(F.max_by("root", F.struct("docs", "root")).alias("main"), F.count("*").alias("roots"))
    minor = early.join(main.where("roots > 1"), "shingle").where("root <> main").drop("main", "roots")
    other = early.select("shingle", *[F.col(c).alias(f"{c}_2") for c in ("doc_id", "n", "root", "rest")])
    enough = F.least("rest", "rest_2") * (100 + percent) >= (F.col("n") + F.col("n_2")) * percent
    pairs = minor.join(other, "shingle").where((F.col("root") != F.col("root_2")) & enough)
    return pairs.select(F.least("doc_id", "doc_id_2").alias("a"), F.greatest("doc_id", "doc_id_2").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    second = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("second")), "b")
    both = second.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("first")), "a")
    common = F.size(F.array_intersect("first", "second"))
    both = both.select("a", "b", common.alias("common"), (F.size("first") + F.size("second")).alias("sizes"))
    return both.where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("a", "b")
