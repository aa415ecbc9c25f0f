"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    links has two columns of one orderable type. Returns node and component
    for every node with a link to another one. Each round points nodes at the
    smallest neighbour of their neighbourhood; rounds end when nothing moves.
    They are checkpointed, so a lost executor costs one round at most. Only
    counts and checksums reach the driver, and no neighbourhood is gathered in
    one place: minima combine before the shuffle.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    links = links.where("node != parent").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("parent", "node"))
        least = both.groupBy("node").agg(F.min("parent").alias("low")).select("node", F.least("node", "low").alias("low"))
        links = (both.where("parent > node").join(least, "node").select(F.col("parent").alias("node"), "low")
                 .where("node != low").distinct())
        least = links.groupBy("node").agg(F.min("low").alias("parent"))
        links = (links.join(least, "node").select(F.explode(F.array(
            F.struct("node", "parent"), F.struct(F.col("low").alias("node"), "parent"))).alias("link"))
            .select("link.*").where("node != parent").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select("node", F.col("parent").alias("component"))
        before = now
