"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources equal) and
1 (as they are), then normalised.  The exponent is the smallest for which no source repeats
its texts more often than allowed and the mixture's entropy stays within its target, found by
bisection.

The weights are then realised within a token budget, by default the least one in which every
text is read at least once: the largest source is read once and the others repeat.  The texts of a source stand in a
random order and are read again from its start until the source's part of the budget is
used.  How far a source has come decides the block of the mixture a text enters, so every
block holds all sources at their weights; inside a block texts are permuted.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.text import stored

STEPS = 8


def tokens_of(text: Column) -> Column:
    """Words of a text and one end token, so that no text is free."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def mixing_exponent(sources: DataFrame, most_repeats: float, entropy: float | None = None, rounds: int = 7,
                    budget_share: float | None = None) -> float:
    """The smallest exponent that keeps repeats and entropy (nats) within their limits; ``sources`` has ``share``.

    Repeats are those at a budget of ``budget_share`` times all tokens, by default at the least
    budget that reads the largest source once.

    Each round tries several exponents in one pass over the sources and keeps the interval
    in which the limits begin to hold.
    """
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tried = [low + (high - low) * k / STEPS for k in range(STEPS)]
        sums = sources.agg(*[f for a in tried for f in (
            F.sum(F.pow("share", F.lit(a))), F.sum(F.pow("share", F.lit(a)) * F.log("share")), F.max(F.pow("share", F.lit(a - 1))), F.min(F.pow("share", F.lit(a - 1))))]).first()
        holds = []
        for k, a in enumerate(tried):
            total, logs, most, least = sums[4 * k:4 * k + 4]
            holds.append(total is not None and (most / least if budget_share is None else budget_share * most / total) <= most_repeats
                         and (entropy is None or _entropy(a, total, logs) <= entropy))
        first = holds.index(True) if True in holds else STEPS
        if first == 0:
            return low
        low, high = tried[first - 1], (tried[first] if first < STEPS else high)
    return high


def _entropy(exponent: float, total: float, logs: float) -> float:
    return log(total) - exponent * logs / total


def mixture(spark: SparkSession, docs: DataFrame, tokens: Column, source: str = "source", order: str = "doc_id",
            budget: int | None = None, most_repeats: float = 4.0, entropy: float | None = None,
            block_tokens: int = 10_000_000, rows_per_part: int = 10_000, tokens_per_part: int = 5_000_000, seed: int = 11) -> DataFrame:
    """The mixture as rows of ``row`` (a row of ``docs``), ``n_tokens``, ``weight`` (of its source), ``repeat``
    (from 0), ``block`` (from 0) and ``slot``; reading by ``block`` and ``slot`` gives the training order.

    ``budget`` is in tokens.  By default it is large enough to read every text once; texts are
    left out only where a smaller one is given.  A source takes texts while it is below its part
    of the budget, so it may exceed it by less than one text.  Rows without a
    source form a source of their own.  Repeated rows are texts of their own; rows without an id
    are placed by their text, if ``docs`` has it.  No source is gathered in one task: its order is
    cut into parts of about ``rows_per_part`` rows and ``tokens_per_part`` tokens at most, and only
    their token sums are put in sequence.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), tokens.cast("long").alias("n_tokens"),
                       F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(order), *([F.when(F.col(order).isNull(), F.xxhash64("text"))] if "text" in docs.columns else [])).alias("place"))
    rows = stored(spark, rows, "mixture-rows")
    count, whole = rows.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    parts = max(1, -(-count // rows_per_part), -(-whole // tokens_per_part))
    rows = rows.withColumn("part", F.pmod(F.shiftrightunsigned("place", 20), F.lit(parts)))
    sums = stored(spark, rows.groupBy("source", "part").agg(F.sum("n_tokens").alias("part_tokens")), "mixture-parts")
    sources = sums.groupBy("source").agg(F.sum("part_tokens").alias("all")).withColumn("share", F.col("all") / F.lit(float(whole or 1)))
    exponent = mixing_exponent(sources, most_repeats, entropy, budget_share=None if budget is None else budget / (whole or 1))
    norm, largest = sources.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    weight = F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0)
    # The power is exactly 1 for the largest source, which is read once and to its end.
    part = F.col("all") * F.pow(F.lit(largest or 1.0) / F.col("share"), F.lit(1 - exponent)) if budget is None else weight * F.lit(float(budget))
    planned = sources.withColumn("weight", weight).withColumn("goal", part).drop("share")
    goal = budget if budget is not None else planned.agg(F.coalesce(F.sum("goal"), F.lit(0.0))).first()[0]
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = (sums.withColumn("begun", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)))
             .join(planned, "source").select("source", "part", "begun", "all", "weight", "goal"))
    inside = Window.partitionBy("source", "part").orderBy("place", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("begun") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    blocks = max(1, round(goal / block_tokens))
    reached = (F.col("before") + F.col("repeat") * F.col("all")) / F.col("goal")
    return (rows.join(begun, ["source", "part"]).withColumn("before", before).where("before < goal")
            .withColumn("repeat", F.explode(F.sequence(F.lit(0), (F.ceil((F.col("goal") - F.col("before")) / F.col("all")) - 1).cast("int"))))
            .select("row", "n_tokens", "weight", "repeat", F.least(F.floor(reached * blocks), F.lit(blocks - 1)).cast("int").alias("block"),
                    F.xxhash64("place", "repeat").alias("slot")))
