"""Exact top-k inner-product search by aggregating sorted lists without random access.

Within a block of vectors every component has a sorted list.  A batch of
queries reads all lists from their better end to growing depths.  What has been
read of a vector is known; an unread component lies between the last value read
and the worst of its list, which bounds the vector's score from both sides.  A
query stops once few vectors can still reach its k-th best lower bound, and
their final scores are resolved.  Queries that no depth settles read the lists
to their ends, where the known part is the score itself.

The bounds of all queries in a batch are matrix products, so a depth costs a
few passes over the block and not a step per query.  Blocks of queries meet
blocks of vectors, so no task holds more than one block of each, however many
vectors there are.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import save_shared

BLOCK = 16384
QUERIES = 2048
BATCH = 128
DEPTHS = (8, 2)  # lists are read to these fractions of their length before they are read whole


def aggregate_lists(vectors: np.ndarray, lists: np.ndarray, queries: np.ndarray, k: int, barred: np.ndarray) -> list[np.ndarray]:
    """For each query, the positions of vectors among which its ``k`` best inner products are.

    ``lists`` holds each component of ``vectors`` in rising order.  ``barred``
    marks, per vector and query, those that must not be found.
    """
    n = len(vectors)
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
    unsettled = np.arange(len(queries))
    slack = 1 + 1e-9 * np.abs(queries).sum(1) * np.abs(lists[[0, -1]]).max()
    for fraction in DEPTHS:
        depth = n // fraction
        if depth <= k or not len(unsettled):
            continue
        top, bottom = lists[n - depth], lists[depth - 1]
        some = queries[unsettled]
        weights = np.concatenate([np.maximum(some, 0), np.minimum(some, 0)], 1).T
        best = np.concatenate([np.maximum(vectors, top), np.minimum(vectors, bottom)], 1)
        worst = np.concatenate([np.where(vectors >= top, vectors, lists[0]), np.where(vectors <= bottom, vectors, lists[-1])], 1)
        out = barred[:, unsettled]
        low = np.where(out, -np.inf, worst @ weights)
        needed = np.partition(low, n - k, axis=0)[n - k]
        able = (best @ weights >= needed - slack[unsettled]) & ~out
        settled = able.sum(0) * 8 <= n
        for at in np.flatnonzero(settled):
            found[unsettled[at]] = np.flatnonzero(able[:, at])
        unsettled = unsettled[~settled]
    if len(unsettled):
        scores = np.where(barred[:, unsettled], -np.inf, vectors @ queries[unsettled].T)
        needed = np.partition(scores, max(0, n - k), axis=0)[max(0, n - k)] - slack[unsettled]
        for at, query in enumerate(unsettled):
            found[query] = np.flatnonzero((scores[:, at] >= needed[at]) & ~barred[:, query])
    return found


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    ids, own = vectors["vec_id"].to_numpy(np.int64), queries["vec_id"].to_numpy(np.int64)
    parts = [np.zeros((3, 0), np.int64)]
    if len(ids) and len(own):
        values, asked = (np.stack(t["vector"].to_list()).astype(np.int64) for t in (vectors, queries))
        known = values.astype(float)
        lists = np.sort(known, axis=0)
        for at in range(0, len(own), BATCH):
            some = slice(at, at + BATCH)
            barred = ids[:, None] == own[some]
            for query, weights, able in zip(own[some], asked[some], aggregate_lists(known, lists, asked[some].astype(float), k, barred)):
                scores = values[able] @ weights
                best = np.lexsort((ids[able], -scores))[:k]
                parts.append(np.stack([np.full(len(best), query), ids[able][best], scores[best]]))
    return pd.DataFrame(np.concatenate(parts, 1).T, columns=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` best other vectors for each row where ``is_query`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components x count as floor(``scale`` * x) and scores are inner products of
    these integers; ties go to the smaller ``vec_id``.  ``vectors`` has unique
    ``vec_id`` and ``embedding``; other columns are ignored.  Rows without an
    id, null or empty vectors, and vectors with a null or non-finite component
    take no part.  Only vectors of the same length are compared.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    usable = save_shared(usable.select(F.col("vec_id").cast("long"), whole.alias("vector"), is_query.alias("asks")), "vectors")
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = max(1, -(-rows // BLOCK)), max(1, -(-asking // QUERIES))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keyed = usable.withColumn("length", F.size("vector"))
    left = keyed.select("length", block.alias("block"), every(groups).alias("group"), "vec_id", "vector")
    right = keyed.where("asks").select("length", every(blocks).alias("block"), group.alias("group"), "vec_id", "vector")
    keys = ["length", "block", "group"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(partial(_search, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
