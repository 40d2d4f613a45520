"""Synthetic rows for rare classes: points between a row and one of its nearest neighbours.

``nearest_rows`` finds exact nearest neighbours within groups.  Rows are cut into
blocks along their first value.  A row first meets its own block; how far its
neighbours lie there bounds where closer ones can be, and it visits the blocks
beside its own, one step further each time, until none of them reaches into that
bound.  No task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators import sampling
from cadastra.session import save_shared

FOUND = "key string, found array<struct<away:double,key:string,values:array<double>>>"


def _cut(rows: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block``, counted within each group along the first value."""
    ranged = rows.repartitionByRange("group", F.get("values", F.lit(0)), "key").sortWithinPartitions("group", F.get("values", F.lit(0)), "key")
    placed = ranged.withColumns({"_range": F.spark_partition_id(), "_part": F.expr(f"monotonically_increasing_id() % (1L << 33) div {block_rows}")})
    placed = save_shared(placed, "ranged-rows")
    order = F.row_number().over(Window.partitionBy("group").orderBy("_range", "_part")) - 1
    blocks = placed.select("group", "_range", "_part").distinct().withColumn("block", order)
    return save_shared(placed.join(blocks, ["group", "_range", "_part"]).drop("_range", "_part"), "blocks")


def nearest_rows(rows: DataFrame, k: int, block_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest other rows of the same ``group`` for every row, by Euclidean distance, the smaller key on ties.

    ``rows`` has ``group``, a unique ``key`` (string) and ``values`` without nulls.
    Returns ``key`` and ``found``, nearest first; fewer in groups of up to k rows.
    """
    rows = _cut(rows, block_rows)
    first = F.get("values", F.lit(0))
    spans = rows.groupBy("group", "block").agg(F.min(first).alias("low"), F.max(first).alias("high"))

    def closest(queries: pa.Table, others: pa.Table) -> pa.Table:
        asked, given = (np.array(t.column("values").to_pylist(), float) for t in (queries, others))
        keys, names = others.column("key").to_pylist(), queries.column("key").to_pylist()
        rank, found = np.argsort(np.argsort(np.array(keys, object))), []
        for at in range(0, len(asked) if len(given) else 0, 256):
            away = np.sqrt(((asked[at : at + 256, None] - given[None]) ** 2).sum(axis=2))
            for name, line in zip(names[at : at + 256], away):
                near = np.flatnonzero(line <= np.partition(line, min(k, len(line) - 1))[min(k, len(line) - 1)])
                near = [i for i in near[np.lexsort((rank[near], line[near]))] if keys[i] != name][:k]
                found.append([{"away": float(line[i]), "key": keys[i], "values": given[i].tolist()} for i in near])
        kind = pa.list_(pa.struct([("away", pa.float64()), ("key", pa.string()), ("values", pa.list_(pa.float64()))]))
        return pa.table({"key": pa.array(names, pa.string()), "found": pa.array(found, kind)})

    def visit(asking: DataFrame) -> DataFrame:
        # renamed, so that both sides of the meeting have columns of their own
        asked = rows.select(*(F.col(c).alias(n) for c, n in (("group", "group"), ("block", "to"), ("key", "key"), ("values", "values")))).join(asking.select("group", "to").distinct(), ["group", "to"], "left_semi")
        return asking.groupBy("group", "to").cogroup(asked.groupBy("group", "to")).applyInArrow(closest, FOUND)

    best = save_shared(visit(rows.withColumnRenamed("block", "to")), "nearest-rows")
    step = 1
    while True:
        reach = F.when(F.size("found") == k, F.element_at("found", -1)["away"]).otherwise(float("inf"))
        beside = rows.join(best, "key").withColumn("reach", reach).withColumn("to", F.explode(F.array(F.col("block") - step, F.col("block") + step)))
        beside = beside.join(spans.withColumnRenamed("block", "to"), ["group", "to"]).where((F.col("low") <= first + F.col("reach")) & (F.col("high") >= first - F.col("reach")))
        beside = save_shared(beside.select("group", "to", "key", "values"), "next-blocks")
        if beside.isEmpty():
            return best
        both = best.unionByName(visit(beside)).groupBy("key").agg(F.flatten(F.collect_list("found")).alias("found"))
        best = save_shared(both.select("key", F.slice(F.array_sort("found"), 1, k).alias("found")), "nearest-rows")
        step += 1


def smote(rows: DataFrame, key: str, label: str, columns: list[str], majority: str, factor: float = 2.0, k: int = 5, seed: int = 13) -> DataFrame:
    """``rows`` and synthetic ones that bring every class but ``majority`` to int(``factor`` * its size) rows.

    A synthetic row lies at a random place between a row without nulls in
    ``columns`` and one of its ``k`` nearest such rows of the class; rows take
    turns.  A class with a single such row repeats it, and one without any stays
    as it is.  Synthetic rows have no key.
    """
    rows = save_shared(rows.select(key, label, *(F.col(c).cast("double").alias(c) for c in columns)), "rows-to-grow")
    rare = rows.where(F.col(label) != majority)
    more = rare.groupBy(label).agg((F.floor(F.count("*") * F.lit(factor)) - F.count("*")).alias("more"))
    whole = sampling.class_rank(rare.dropna(subset=columns), key, seed, by=[label], rank_name="turn", size_name="size").join(more, label)
    whole = whole.withColumn("times", F.ceil((F.col("more") - F.col("turn")) / F.col("size"))).where("times > 0")
    near = nearest_rows(rare.dropna(subset=columns).select(F.col(label).alias("group"), F.col(key).alias("key"), F.array(*columns).alias("values")), k)
    seeds = whole.join(near.withColumnRenamed("key", key), key).withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
    chosen = F.get("found", F.pmod(F.xxhash64(F.lit(seed), key, "copy"), F.greatest(F.size("found"), F.lit(1))).cast("int"))["values"]
    part = F.pmod(F.xxhash64(F.lit(seed + 1), key, "copy"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    seeds = seeds.withColumns({"other": chosen, "part": part})
    between = [(F.col(c) + F.col("part") * (F.coalesce(F.get("other", F.lit(i)), c) - F.col(c))).alias(c) for i, c in enumerate(columns)]
    made = seeds.select(F.lit(None).cast("string").alias(key), label, F.lit(True).alias("synthetic"), *between)
    return rows.select(key, label, F.lit(False).alias("synthetic"), *columns).unionByName(made)
