"""Union-find over the cluster: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.session import save_shared


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of steps.

    ``links`` has long columns ``a`` and ``b``; repeated links and links of a
    node with itself are harmless.  Every round hooks neighbours to the
    smallest node that they share, which halves the depth of long chains, and
    keeps no more links than there were.  Only sums and minima are computed per
    node, so a node with very many links is no burden to one task.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, before = save_shared(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        links = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = links.distinct()
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        hooked = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = save_shared(hooked.unionByName(least.select("node", F.col("least").alias("root"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
