"""Mixing sources into one training order with temperature-scaled weights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.storage import stored

#: Exponents that one pass over the sources tries at once.
PROBES = 15
PASSES = 6
#: Rows whose running total one task step computes.
ROWS_PER_BUCKET = 2000


def estimated_tokens(text: str | Column) -> Column:
    """A quarter of the UTF-8 bytes, a cheap measure of tokens in any script; 0 for null."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def find_exponent(
    sources: DataFrame, target_entropy: float | None, max_repetition: float | None
) -> float:
    """The smallest exponent from 0 to 1 that keeps within both limits.

    ``sources`` has one row per source with its ``share`` of all tokens. Weights are shares to
    the power of the exponent, normalised: 1 keeps the sources as they are, 0 gives each the
    same weight. Entropy (as a share of the largest possible one) and repetition (reads of the
    rarest source for one read of the largest) both fall as the exponent grows, so the
    interval that holds the answer is cut again and again. All sources are evaluated by Spark.
    """

    def excess(exponent: float) -> Column:
        powered = F.pow("share", F.lit(exponent))
        total = F.sum(powered)
        entropy = F.log(total) - exponent * F.sum(powered * F.log("share")) / total
        even = F.log(F.count("*").cast("double"))
        times = F.pow(F.max("share") / F.min("share"), F.lit(1 - exponent))
        return (F.lit(target_entropy is not None) & (entropy > (target_entropy or 0) * even)) | (
            F.lit(max_repetition is not None) & (times > (max_repetition or 0))
        )

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        probes = [low + (high - low) * i / PROBES for i in range(PROBES + 1)]
        flags = sources.agg(*[excess(p).alias(f"p{i}") for i, p in enumerate(probes)]).first()
        first = next((i for i, over in enumerate(flags) if not over), PROBES)
        if first == 0:
            return probes[0]
        low, high = probes[first - 1], probes[first]
    return high


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    tokens: Column | None = None,
    target_entropy: float | None = None,
    max_repetition: float | None = 2.0,
    budget_tokens: int | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """A training order in which every stretch holds the sources by their target weights.

    Source token shares are raised to the exponent of ``find_exponent`` and normalised. Each
    source is read in a random permutation, again and again, until it has given its weight's
    part of the budget; by default the budget is the least one that reads every document at
    least once. The stream is cut into blocks of about ``block_tokens``, each of which holds
    all sources by weight and is shuffled.

    Returns ``document`` (a struct of all columns of the input row), ``repetition`` (from 0),
    ``block`` (from 0), ``place`` (sort key within the block), and ``weight`` of the source.
    Null counts as a source of its own; documents without tokens count as one token; repeated
    rows are documents of their own; an empty table gives an empty result.

    Running totals are computed in buckets of a source, so a source of any size is spread
    over many tasks.
    """
    measured = estimated_tokens("text") if tokens is None else tokens
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(source_column)).alias("source_key"),
        F.greatest(F.coalesce(measured, F.lit(1)), F.lit(1)).cast("long").alias("tokens"),
    )
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "id", "tokens"))
    count = docs.count()
    bits = max(0, math.ceil(math.log2(max(1, count) / ROWS_PER_BUCKET)))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(1 << bits)))
    parts = stored(rows.groupBy("source_key", "bucket").agg(F.sum("tokens").alias("part")))
    totals = parts.groupBy("source_key").agg(F.sum("part").alias("total"))
    corpus = parts.agg(F.sum("part")).first()[0] or 1
    shares = stored(totals.withColumn("share", F.col("total") / F.lit(corpus)))
    exponent = find_exponent(shares, target_entropy, max_repetition) if count else 1.0
    normaliser, largest = shares.agg(
        F.sum(F.pow("share", F.lit(exponent))), F.max("share")
    ).first()
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Reads of a source: (share ** exponent / normaliser) * budget / total.
    lossless = (largest or 1) ** (1 - exponent) * (normaliser or 1) * corpus
    budget = budget_tokens or lossless
    offsets = (
        parts.withColumn("base", F.coalesce(F.sum("part").over(before), F.lit(0)))
        .join(shares, "source_key")
        .select(
            "source_key",
            "bucket",
            "base",
            "total",
            (F.pow("share", F.lit(exponent)) / F.lit(normaliser or 1.0)).alias("weight"),
        )
    )
    running = (
        Window.partitionBy("source_key", "bucket")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    quota = F.round(F.col("weight") * F.lit(float(budget)))
    streamed = (
        rows.withColumn("upto", F.sum("tokens").over(running))
        .join(offsets, ["source_key", "bucket"])
        .withColumn("start", F.col("base") + F.col("upto") - F.col("tokens"))
        .withColumn("reads", F.ceil((quota - F.col("start")) / F.col("total")).cast("int"))
        .where("reads > 0")
        .withColumn("repetition", F.explode(F.sequence(F.lit(0), F.col("reads") - 1)))
    )
    blocks = max(1, round(budget / block_tokens))
    reached = (F.col("repetition") * F.col("total") + F.col("start")) / quota
    return streamed.select(
        "document",
        "repetition",
        F.floor(reached * blocks).alias("block"),
        F.xxhash64(F.lit(seed), "draw", "repetition").alias("place"),
        "weight",
    )
