"""Mixing sources to target weights with a temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as they are).  The exponent is found by bisection,
so that the weights reach a wanted entropy or no source is repeated more often
than allowed.  The weights are then realised within a token budget: sources are
read in epochs, each epoch in its own random order, and the stream is cut into
blocks that all hold the target shares.

Only DataFrame functions are used.  Running totals come in two steps, buckets
and ranks within a bucket, so a source with most of the rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorcast.sources.storage import checkpoint_root

BUCKETS = 1024  # parts of a source's random order that are summed apart


def word_count(text: Column) -> Column:
    """Words between white space; at least 1, so that no document is free."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")), F.lit(1)).cast("long")


def fit_exponent(totals: DataFrame, max_repeats: float | None = None, entropy: float | None = None, passes: int = 5) -> float:
    """The exponent for the totals ``(source, tokens)``.

    Give one target.  ``entropy`` (in nats) wants the largest exponent whose
    weights have at least that entropy; ``max_repeats`` the smallest exponent at
    which the most repeated source is read at most that many times as often as
    the least repeated one.  Both measures fall as the exponent grows.  Each
    pass evaluates 31 exponents in one aggregation, which halves the bracket
    five times.  An unreachable target gives the nearest end, 0 or 1.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    low, high = 0.0, 1.0
    shares = totals.select((F.col("tokens") / F.sum("tokens").over(Window.partitionBy())).alias("share"))
    for _ in range(passes):
        tried = [low + (high - low) * k / 32 for k in range(1, 32)]
        power = F.pow("share", F.col("e"))
        found = shares.select("share", F.explode(F.array(*map(F.lit, tried))).alias("e")).groupBy("e").agg(
            F.sum(power).alias("z"), F.sum(power * F.col("e") * F.log("share")).alias("s"),
            F.max(F.pow("share", F.col("e") - 1)).alias("most"), F.min(F.pow("share", F.col("e") - 1)).alias("least"),
        )
        enough = F.log("z") - F.col("s") / F.col("z") >= entropy if entropy is not None else F.col("most") > max_repeats * F.col("least")
        above = found.where(enough).agg(F.max("e")).first()[0]  # the target lies at or above this exponent
        low, high = (low if above is None else above), (tried[0] if above is None else min(high, above + (high - low) / 32))
    return low if entropy is not None else high


def mixture(
    docs: DataFrame,
    tokens: Column,
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 4_000_000,
    seed: int = 0,
) -> DataFrame:
    """One row per use of a document ``(doc_id, source)`` in the mixed stream.

    Returns doc_id, source, tokens, weight (the source's target share), epoch
    (from 0), block and slot (the document's place in the block, from 0).
    ``budget`` is the stream's length in tokens; without it, the stream is just
    long enough that every document is used at least once.  With a budget, a
    source gets its share to within one document.  A null source is a source of
    its own; repeated rows are used like different documents.  An empty table
    gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", "source", tokens.alias("tokens"))
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    exponent = fit_exponent(totals, None if entropy is not None else max_repeats, entropy)
    everything = Window.partitionBy()
    weights = totals.withColumn("weight", F.pow(F.col("tokens") / F.sum("tokens").over(everything), F.lit(exponent)))
    weights = weights.withColumn("weight", F.col("weight") / F.sum("weight").over(everything))
    length = F.lit(float(budget)) if budget is not None else F.max(F.col("tokens") / F.col("weight")).over(everything)
    weights = weights.select(
        F.col("source").alias("_source"), "weight", F.col("tokens").alias("_total"), length.alias("_length"),
        # rounded, so that a source meant to be read once is not read 1.0000000001 times
        F.round(length * F.col("weight") / F.col("tokens"), 9).alias("_repeats"),
    )
    uses = rows.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    uses = uses.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("_repeats").cast("int") - 1, F.lit(0)))))
    uses = uses.withColumn("_order", F.xxhash64(F.lit(seed), "epoch", "doc_id")).withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)))

    part = ["source", "epoch", "_bucket"]
    sums = uses.groupBy(*part).agg(F.sum("tokens").alias("_sum"))
    along = Window.partitionBy("source", "epoch").orderBy("_bucket")
    sums = sums.select(*(F.col(c).alias(f"_{c}_of") for c in part), (F.sum("_sum").over(along) - F.col("_sum")).alias("_before"))
    within = Window.partitionBy(*part).orderBy("_order", "tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = uses.withColumn("_within", F.sum("tokens").over(within) - F.col("tokens"))
    placed = placed.join(sums, [F.col(c).eqNullSafe(F.col(f"_{c}_of")) for c in part])
    at = F.col("epoch") + (F.col("_before") + F.col("_within")) / F.col("_total")  # in epochs
    placed = placed.withColumn("_at", at).where("_at < _repeats")
    blocks = F.greatest(F.ceil(F.col("_length") / block_tokens), F.lit(1))
    placed = placed.withColumn("block", F.floor(F.col("_at") / F.col("_repeats") * blocks))
    slot = F.row_number().over(Window.partitionBy("block").orderBy("_order", "epoch", "doc_id")) - 1
    return placed.select("doc_id", "source", "tokens", "weight", "epoch", "block", slot.cast("long").alias("slot"))
