"""Audit replicas of web archives with Merkle trees over offset ranges.

Pages are kept as WARC records in archive files.  The leaves of a file's tree
are hashes of its records; every inner node hashes, in order, the nodes that
start in its range of offsets, and ranges widen sixteenfold per level.  Two
replicas agree if their roots do.  Where they differ, the audit compares only
the children of differing nodes, level by level, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import save_shared

# Offsets covered by a node of the lowest inner level, and how much wider the next level's are.
LEAF_RANGE = 1 << 16
FANOUT = 16


def warc_record(url: Column, body: Column, record_id: Column) -> Column:
    """The bytes of a WARC resource record; null parts count as empty."""
    body = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def archive_pages(pages: DataFrame, pages_per_file: int = 500) -> DataFrame:
    """Pages as records of archive files: ``archive``, ``start`` and ``end`` offsets, ``page_id``, ``record``.

    A file takes a run of ``pages_per_file`` page ids, which bounds its size.
    Pages without an id share the file with a null name.
    """
    record = warc_record(F.col("url"), F.col("html"), F.col("page_id"))
    records = pages.select("page_id", F.floor(F.col("page_id") / pages_per_file).alias("archive"), record.alias("record"))
    so_far = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, 0)
    records = records.withColumn("end", F.sum(F.octet_length("record").cast("long")).over(so_far))
    return records.select("archive", (F.col("end") - F.octet_length("record")).alias("start"), "end", "page_id", "record")


def merkle_tree(records: DataFrame) -> DataFrame:
    """All nodes of all files' trees: ``archive``, ``level`` (0: records), ``node``, ``start``, ``end``, ``hash``.

    ``records`` has ``archive``, ``start``, ``end`` and ``record``.  A record's
    node number is its start; an inner node's is the number of its range.  All
    trees have the height that the longest file needs, so that roots compare.
    """
    leaf = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    level = save_shared(records.select("archive", F.lit(0).alias("level"), F.col("start").alias("node"), "start", "end", leaf.alias("hash")), "leaves")
    longest = level.agg(F.max("start")).first()[0] or 0
    tree, width = level, LEAF_RANGE
    while True:
        child = F.struct("start", "end", "hash")
        nodes = level.groupBy("archive", (F.col("level") + 1).alias("level"), F.floor(F.col("start") / width).alias("node"))
        hashes = F.concat_ws(",", F.transform(F.array_sort(F.collect_list(child)), lambda c: F.concat_ws(":", c["start"], c["end"], c["hash"])))
        level = nodes.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sha2(hashes, 256).alias("hash"))
        tree = tree.unionByName(level)
        if width > longest:
            return save_shared(tree, "merkle-tree")
        width *= FANOUT


def damaged_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas differ: ``archive``, ``start``, ``first_end``, ``second_end``, ``state``.

    ``first`` and ``second`` are tables of records.  ``state`` is "changed", or
    "missing" or "added" for records that only the first or the second holds.
    Equal replicas, also two empty ones, give no rows.
    """
    first, second = merkle_tree(first), merkle_tree(second)
    height = max(t.agg(F.max("level")).first()[0] or 0 for t in (first, second))
    suspects = None
    for level in range(height, -1, -1):
        width = LEAF_RANGE * FANOUT**level  # of the level above
        sides = [t.where(F.col("level") == level).select("archive", "node", "start", "end", "hash") for t in (first, second)]
        if suspects is not None:
            parent = F.floor(F.col("start") / width)
            sides = [s.join(suspects, s.archive.eqNullSafe(suspects.parent_archive) & (parent == suspects.parent), "left_semi") for s in sides]
        a, b = sides[0].alias("a"), sides[1].alias("b")
        both = a.join(b, F.expr("a.archive <=> b.archive and a.node = b.node"), "full")
        differ = both.where("not (a.hash <=> b.hash and a.end <=> b.end)")
        if level:
            suspects = save_shared(
                differ.select(F.coalesce("a.archive", "b.archive").alias("parent_archive"), F.coalesce("a.node", "b.node").alias("parent")), "suspects"
            )
    state = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "added").otherwise("changed")
    return differ.select(
        F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.start", "b.start").alias("start"),
        F.col("a.end").alias("first_end"), F.col("b.end").alias("second_end"), state.alias("state"),
    )
