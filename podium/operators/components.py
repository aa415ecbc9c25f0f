"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_connected(links: DataFrame) -> DataFrame:
    """``(id, least)``: the smallest id that each linked id is connected with.

    links has two columns of ids. In every round an id takes the smallest label
    among its neighbours', and then that label's own label, so long chains
    shrink quickly. Rounds are checkpointed to the session's shared folder.
    """
    a, b = links.columns
    both = (links.select(F.col(a).alias("id"), F.col(b).alias("other"))
            .union(links.select(F.col(b), F.col(a))).distinct().checkpoint())
    labels = both.groupBy("id").agg(F.least("id", F.min("other")).alias("least")).checkpoint()
    while True:
        near = both.join(labels.toDF("other", "near"), "other").groupBy("id").agg(F.min("near").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("least", "near").alias("least"))
        jumps = lower.toDF("least", "further")
        moved = (lower.join(jumps, "least").select("id", F.least("least", "further").alias("now"))
                 .join(labels, "id").select("id", "now", (F.col("now") != F.col("least")).alias("moved")).checkpoint())
        labels = moved.select("id", F.col("now").alias("least"))
        if moved.where("moved").isEmpty():
            return labels
