"""Mixing sources to target weights.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), normalised. Bisection finds the largest
exponent with a wanted entropy, or the smallest that repeats no source more
often than allowed. The weights are then realised: a source's documents are
dealt to blocks, and its blocks are taken in a random order, anew for each pass,
until the source has filled its token budget. Every draw has a place between 0
and 1; read in order of place, each stretch of the mix has the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from podium.llm.tables import checkpoint_dir, read_table

BLOCKS = 256
STEPS = 40
ENTROPY = 0.95


def count_tokens(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_weights(sizes: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                   budget: float = 1.0) -> DataFrame:
    """source, tokens and weight of every source with tokens; weights sum to 1.

    Give one goal. entropy: entropy of the weights as a share of the largest
    possible. max_repeats: passes over any source when budget times all tokens
    are drawn. Where no exponent from 0 to 1 meets the goal, the nearer end
    counts. Each step is one aggregate over the sources; only sums reach the
    driver.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    sizes = sizes.where("tokens > 0")
    total, count = sizes.agg(F.sum("tokens"), F.count("*")).first()
    share = F.col("tokens") / F.lit(float(total or 1))

    def meets(exponent: float) -> bool:
        power = F.pow(share, F.lit(exponent))
        norm, logs, most = sizes.agg(F.sum(power), F.sum(power * F.log(share)), F.max(power / share)).first()
        if entropy is not None:
            return math.log(norm) - exponent * logs / norm >= entropy * math.log(count) - 1e-9
        return budget * most / norm <= max_repeats + 1e-9

    flat_end, met_end = (1.0, 0.0) if entropy is not None else (0.0, 1.0)
    exponent = flat_end if count and meets(flat_end) else met_end
    if count and exponent == met_end and meets(met_end):
        missed = flat_end
        for _ in range(STEPS):
            middle = (missed + exponent) / 2
            missed, exponent = (missed, middle) if meets(middle) else (middle, exponent)
            if abs(missed - exponent) < 1e-4:
                break
    power = F.pow(share, F.lit(exponent))
    norm = sizes.agg(F.sum(power)).first()[0] or 1.0
    return sizes.select("source", "tokens", (power / norm).alias("weight"))


def mix_sources(documents: DataFrame, entropy: float | None = ENTROPY, max_repeats: float | None = None,
                budget: float = 1.0, seed: int = 1) -> DataFrame:
    """Documents drawn to the target weights, with epoch (int) and place (double) added.

    budget is the number of tokens to draw as a multiple of those there are. A
    document appears once for each pass (epoch, from 0) that takes it. The last
    block of a source is cut to a random share of its documents, so a budget is
    met to a part of one block, a 256th of the source. Null is a source like any
    other; sources without tokens are left out. Existing columns named epoch or
    place are replaced.
    """
    checkpoint_dir(documents.sparkSession)
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    blocks = (documents.groupBy("source", block.alias("block")).agg(F.sum(count_tokens(F.col("text"))).alias("tokens"))
              .checkpoint())
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    goals = source_weights(sizes, entropy, max_repeats, budget).select(
        F.col("source").alias("of"), F.col("tokens").alias("pass_tokens"), (F.col("weight") * budget * total).alias("wanted"))
    passes = F.ceil(F.col("wanted") / F.col("pass_tokens")).cast("int")
    order = W.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    draws = (blocks.join(goals, F.col("source").eqNullSafe(F.col("of")))
             .select("*", F.explode(F.sequence(F.lit(0), passes - 1)).alias("epoch"))
             .withColumn("before", F.col("epoch") * F.col("pass_tokens") + F.sum("tokens").over(order) - F.col("tokens"))
             .where("before < wanted")
             .select("of", F.col("block").alias("of_block"), "epoch", (F.col("before") / F.col("wanted")).alias("place"),
                     ((F.col("wanted") - F.col("before")) / F.greatest("tokens", F.lit(1))).alias("part")))
    kept = [documents[c] for c in documents.columns if c not in ("epoch", "place")]
    chance = F.pmod(F.xxhash64(documents["doc_id"], draws["epoch"], F.lit(seed + 1)), F.lit(1 << 20)) / F.lit(1 << 20)
    return (documents.join(draws, documents["source"].eqNullSafe(draws["of"]) & (block == draws["of_block"]))
            .where(chance < draws["part"]).select(*kept, draws["epoch"], draws["place"]))


def mix_document_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The draws of the document mix: doc_id, source, epoch and place."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "source", "epoch", "place")
