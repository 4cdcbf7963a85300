"""Exact statistics as DataFrame operators, evaluated per group in one plan.

Spark has no log-gamma or hypergeometric function, so Fisher's exact test walks the
hypergeometric support explicitly: for fixed margins, the ratio of consecutive table
probabilities is a simple rational, and its running log-sum gives every ``log P(x)`` up to
a shared constant.  The support of a 2x2 table has at most ``min(row, column)`` + 1 points,
so each group expands to a bounded number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# relative tolerance SciPy-style two-sided tests use when comparing table probabilities
FISHER_RELATIVE_TOLERANCE = 1e-7


def fisher_exact(df: DataFrame, key: str, a: str = "a", b: str = "b", c: str = "c", d: str = "d",
                 out: str = "p_value") -> DataFrame:
    """Two-sided Fisher exact p-value of the integer 2x2 table ``[[a, b], [c, d]]`` per ``key``.

    The p-value sums the probabilities of all tables with the same margins whose probability
    is at most that of the observed one (times 1 + 1e-7); it is 1 when a margin is 0.
    Returns ``key`` and ``out`` only.
    """
    A, B, C, D = (F.col(x).cast("bigint") for x in (a, b, c, d))
    r1, r2, c1 = A + B, C + D, A + C
    lo = F.greatest(F.lit(0).cast("bigint"), c1 - r2)
    hi = F.least(r1, c1)
    support = df.select(
        F.col(key), A.alias("_a"), r1.alias("_r1"), r2.alias("_r2"), c1.alias("_c1"), lo.alias("_lo"),
        F.explode(F.sequence(lo, hi)).alias("_x"))
    x = F.col("_x")
    step = F.when(x > F.col("_lo"),
                  F.log(F.col("_r1") - x + 1) + F.log(F.col("_c1") - x + 1)
                  - F.log(x) - F.log(F.col("_r2") - F.col("_c1") + x)).otherwise(F.lit(0.0))
    ordered = Window.partitionBy(key).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key)
    logs = support.withColumn("_l", F.sum(step).over(ordered))
    logs = (logs.withColumn("_m", F.max("_l").over(whole))
            .withColumn("_la", F.max(F.when(x == F.col("_a"), F.col("_l"))).over(whole)))
    keep = F.col("_l") <= F.col("_la") + F.lit(math.log1p(FISHER_RELATIVE_TOLERANCE))
    weight = F.exp(F.col("_l") - F.col("_m"))
    p = logs.groupBy(key).agg((F.sum(F.when(keep, weight).otherwise(0.0)) / F.sum(weight)).alias("_p"))
    return p.select(key, F.least(F.col("_p"), F.lit(1.0)).alias(out))


def markov_distribution(matrix: list[list[Column]], steps: Column | int, start=(1.0, 0.0, 0.0)) -> Column:
    """Distribution after ``steps`` applications of a 3-state matrix, as a struct ``s0, s1, s2``.

    Evaluated with ``aggregate`` over ``sequence(1, steps)``; 0 steps gives ``start``.
    """
    k = F.lit(steps) if isinstance(steps, int) else steps
    init = F.struct(*(F.lit(float(v)).alias(f"s{i}") for i, v in enumerate(start)))
    seq = F.when(k >= 1, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))

    def step(v, _):
        s = [v["s0"], v["s1"], v["s2"]]
        return F.struct(*((s[0] * matrix[0][j] + s[1] * matrix[1][j] + s[2] * matrix[2][j]).alias(f"s{j}")
                          for j in range(3)))

    return F.aggregate(seq, init, step)
