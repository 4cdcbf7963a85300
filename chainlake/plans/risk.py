"""Repeat-hack risk: does a project that was hacked once get hacked again more often?

Input is a project table (the population, with its chain as cohort) and an incident table.
Every statistic is computed per cohort -- each chain plus ``all`` -- in one plan: a
per-project incident count, one rollup to state counts, and column arithmetic.  States:
never hacked (``n0``), hacked once (``n1``), hacked more than once (``n2``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.operators.records import distinct_copies
from chainlake.operators.stats import fisher_exact, markov_distribution

ALL_COHORT = "all"
HALF = 0.5                 # Haldane-Anscombe correction added to every cell
SIGNIFICANCE = 0.05
MARKOV_STEPS = 1000


def incident_count_table(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per project: chain and number of distinct incidents (0 included).

    Incidents are first counted per project (partial aggregation before the shuffle), then
    attached to the project table, so a project with many incidents never fans out a join.
    """
    counts = (incidents.where(F.col("project_id").isNotNull())
              .groupBy("project_id").agg(F.count_distinct("incident_id").alias("n_incidents")))
    return (projects.select("project_id", "chain").join(counts, "project_id", "left")
            .select("project_id", "chain",
                    F.coalesce(F.col("n_incidents"), F.lit(0)).cast("bigint").alias("n_incidents")))


def unknown_project_incidents(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents whose project is in no project row (each incident once)."""
    return (distinct_copies(incidents)
            .join(projects.select("project_id"), "project_id", "left_anti"))


def state_counts(counts: DataFrame) -> DataFrame:
    """Per cohort (each chain and ``all``): population, n0, n1, n2 and total incidents."""
    n = F.col("n_incidents")
    rolled = counts.rollup("chain").agg(
        F.count(F.lit(1)).alias("population"),
        F.count_if(n == 0).alias("n0"), F.count_if(n == 1).alias("n1"), F.count_if(n > 1).alias("n2"),
        F.sum(n).alias("total_incidents"), F.grouping("chain").alias("_g"))
    cohort = F.when(F.col("_g") == 1, F.lit(ALL_COHORT)).otherwise(F.col("chain"))
    return rolled.select(cohort.alias("cohort"), *(F.col(c).cast("bigint").alias(c) for c in
                                                   ("population", "n0", "n1", "n2", "total_incidents")))


def _states(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    return state_counts(incident_count_table(projects, incidents))


def hack_state_counts(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per cohort: projects never hacked, hacked once and hacked more than once."""
    return _states(projects, incidents).select("cohort", "population", "n0", "n1", "n2")


def incident_summary(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per cohort: incidents, projects hit at least once and repeatedly, and the repeat percentage."""
    s = _states(projects, incidents)
    hit_any = F.col("n1") + F.col("n2")
    return s.select("cohort", "population",
                    F.coalesce(F.col("total_incidents"), F.lit(0)).cast("bigint").alias("total_incidents"),
                    hit_any.alias("hit_any"), F.col("n1").alias("hit_once"), F.col("n2").alias("hit_repeat"),
                    F.try_divide(F.col("n2") * F.lit(100.0), hit_any).alias("repeat_pct"))


def repeat_survival(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per cohort and number of days: the chance that a hit project has not been hit again (Kaplan-Meier estimate).

    A project is watched from its first incident to its second, or to the latest incident on
    record.  Rows are those days on which a second incident fell.
    """
    hits = distinct_copies(incidents, ["incident_id", "project_id", "incident_date"]).where(F.col("incident_date").isNotNull())
    last = hits.select(F.max("incident_date")).scalar()
    order = Window.partitionBy("project_id").orderBy("incident_date", "incident_id")
    first_two = hits.withColumn("n", F.row_number().over(order)).where("n <= 2")
    watched = (first_two.groupBy("project_id")
               .agg(F.min("incident_date").alias("first"), F.max("incident_date").alias("second"), (F.max("n") == 2).alias("again"))
               .join(projects.select("project_id", "chain"), "project_id"))
    days = F.datediff(F.when(F.col("again"), F.col("second")).otherwise(last), "first")
    by_day = (watched.select(F.explode(F.array("chain", F.lit(ALL_COHORT))).alias("cohort"), days.alias("days"), "again")
              .groupBy("cohort", "days").agg(F.count("*").alias("ended"), F.count_if("again").alias("repeats")))
    day = Window.partitionBy("cohort").orderBy("days")
    at_risk = F.sum("ended").over(day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stays = F.product(1 - F.col("repeats") / F.col("at_risk")).over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (by_day.withColumn("at_risk", at_risk).withColumn("p_not_hit_again", stays).where("repeats > 0")
            .select("cohort", "days", "at_risk", "repeats", "p_not_hit_again"))


def _cells(s: DataFrame) -> DataFrame:
    return s.select("cohort", F.col("n1").alias("a"), F.col("n2").alias("b"), F.col("n0").alias("c"),
                    F.lit(0).cast("bigint").alias("d"), *s.columns[1:])


def contingency_table(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """The 2x2 table ``[[n1, n2], [n0, 0]]`` per cohort, raw and with half a count added."""
    t = _cells(_states(projects, incidents))
    return t.select("cohort", "a", "b", "c", "d",
                    *((F.col(x) + F.lit(HALF)).cast("double").alias(f"{x}_adj") for x in "abcd"))


def fisher_test(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per cohort: the two-sided Fisher exact p-value of the 2x2 table and whether it is below 0.05."""
    t = _cells(_states(projects, incidents))
    p = fisher_exact(t, "cohort")
    return (t.select("cohort", "a", "b", "c", "d").join(p, "cohort", "inner")
            .withColumn("significant", F.col("p_value") < F.lit(SIGNIFICANCE)))


def _odds(t: DataFrame) -> list[Column]:
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    raw = F.when(b * c != 0, (a * d) / (b * c))
    adj = ((a + HALF) * (d + HALF)) / ((b + HALF) * (c + HALF))
    return [raw.alias("odds_ratio"), adj.alias("odds_ratio_adj")]


def odds_ratio(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per cohort: the odds ratio on raw cells (null when b * c = 0) and with half a count added."""
    t = _cells(_states(projects, incidents))
    return t.select("cohort", *_odds(t))


def _relative_risk() -> list[Column]:
    n1, n2, pop = (F.col(x).cast("double") for x in ("n1", "n2", "population"))
    p_again = F.try_divide(n2, n1 + n2)
    p_first = F.try_divide(n1 + n2, pop)
    return [p_again.alias("p_again"), p_first.alias("p_first"),
            F.try_divide(p_again, p_first).alias("relative_risk")]


def relative_risk(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per cohort: chance a hit project is hit again, chance any project is hit, and their ratio."""
    return _states(projects, incidents).select("cohort", *_relative_risk())


def _rates() -> tuple[Column, Column]:
    n1, n2, pop = (F.col(x).cast("double") for x in ("n1", "n2", "population"))
    p01 = F.coalesce(F.try_divide(n1, pop), F.lit(0.0))
    p12 = F.coalesce(F.try_divide(n2, n1 + n2), F.lit(0.0))
    return p01, p12


def _matrix(p01: Column, p12: Column) -> list[list[Column]]:
    zero, one = F.lit(0.0), F.lit(1.0)
    return [[one - p01, p01, zero], [zero, one - p12, p12], [zero, zero, one]]


def transition_matrix(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Nine rows per cohort: the never/once/multiple transition probabilities."""
    p01, p12 = _rates()
    m = _matrix(p01, p12)
    cells = F.array(*(F.struct(F.lit(i).alias("from_state"), F.lit(j).alias("to_state"), m[i][j].alias("p"))
                      for i in range(3) for j in range(3)))
    return _states(projects, incidents).select("cohort", F.inline(cells))


def state_distribution(projects: DataFrame, incidents: DataFrame, k: int = MARKOV_STEPS) -> DataFrame:
    """Distribution after ``k`` steps from never hacked."""
    if k < 0:
        raise ValueError("k must be >= 0")
    p01, p12 = _rates()
    v = markov_distribution(_matrix(p01, p12), k)
    return _states(projects, incidents).select(
        "cohort", F.lit(k).cast("int").alias("steps"),
        v["s0"].alias("p_never"), v["s1"].alias("p_once"), v["s2"].alias("p_multiple"))


def transition_risk_ratio(projects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per cohort: whether a repeat hack is likelier than a first one (p12 > p01), and by what factor."""
    p01, p12 = _rates()
    return _states(projects, incidents).select(
        "cohort", p01.alias("p01"), p12.alias("p12"), (p12 > p01).alias("repeat_more_likely"),
        F.when(p01 != 0, p12 / p01).alias("factor"))


def repeat_hack_risk_report(projects: DataFrame, incidents: DataFrame, k: int = MARKOV_STEPS) -> DataFrame:
    """The whole study per cohort in one row: counts, exact test, odds, risks, Markov results."""
    return report_from_states(_states(projects, incidents), k)


def write_report(report: DataFrame, path: str) -> None:
    """Write the report table (small: one row per cohort)."""
    report.coalesce(1).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------------------- hit tables (CSV)

HIT_COUNT_COLUMN = "Number of times hacked"


def read_hit_table(spark, path: str, count_column: str = HIT_COUNT_COLUMN,
                   cohort_column: str | None = None) -> DataFrame:
    """Read a CSV with a header and one row per hacked project; column names may hold spaces.

    Returns ``cohort`` (``all`` when no cohort column is named) and ``n_incidents``.
    """
    raw = spark.read.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    cohort = F.col(f"`{cohort_column}`") if cohort_column else F.lit(ALL_COHORT)
    return raw.select(cohort.alias("cohort"),
                      F.col(f"`{count_column}`").try_cast("bigint").alias("n_incidents"))


def states_from_hits(hits: DataFrame, populations: DataFrame) -> DataFrame:
    """State counts when only hit projects are listed: ``n0`` is the population minus the hit ones.

    ``populations`` holds ``cohort`` and ``population``; every cohort of the hit table is
    also summed into ``all`` unless it already is ``all``.
    """
    n = F.col("n_incidents")
    per = hits.where(n >= 1).groupBy("cohort").agg(
        F.count_if(n == 1).alias("n1"), F.count_if(n > 1).alias("n2"), F.sum(n).alias("total_incidents"))
    total = per.where(F.col("cohort") != ALL_COHORT).agg(
        F.lit(ALL_COHORT).alias("cohort"), F.sum("n1").alias("n1"), F.sum("n2").alias("n2"),
        F.sum("total_incidents").alias("total_incidents"))
    per = per.unionByName(total.where(F.col("n1").isNotNull()))
    per = per.groupBy("cohort").agg(*(F.sum(c).alias(c) for c in ("n1", "n2", "total_incidents")))
    j = populations.join(per, "cohort", "left")
    n1, n2 = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("n1", "n2"))
    return j.select("cohort", F.col("population").cast("bigint").alias("population"),
                    (F.col("population") - n1 - n2).cast("bigint").alias("n0"), n1.alias("n1"), n2.alias("n2"),
                    F.coalesce(F.col("total_incidents"), F.lit(0)).cast("bigint").alias("total_incidents"))


def report_from_states(s: DataFrame, k: int = MARKOV_STEPS) -> DataFrame:
    """The risk report columns for any state-count table (cohort, population, n0, n1, n2)."""
    t = _cells(s)
    p01, p12 = _rates()
    v = markov_distribution(_matrix(p01, p12), k)
    base = t.select("cohort", "population", "n0", "n1", "n2", *_odds(t), *_relative_risk(),
                    p01.alias("p01"), p12.alias("p12"), F.when(p01 != 0, p12 / p01).alias("factor"),
                    v["s0"].alias("p_never"), v["s1"].alias("p_once"), v["s2"].alias("p_multiple"))
    p = fisher_exact(t, "cohort").withColumn("significant", F.col("p_value") < F.lit(SIGNIFICANCE))
    return base.join(p, "cohort", "inner").select(
        "cohort", "population", "n0", "n1", "n2", "p_value", "significant", "odds_ratio", "odds_ratio_adj",
        "p_again", "p_first", "relative_risk", "p01", "p12", "factor", "p_never", "p_once", "p_multiple")


def hit_table_report(spark, path: str, populations: DataFrame, count_column: str = HIT_COUNT_COLUMN,
                     cohort_column: str | None = None, k: int = MARKOV_STEPS) -> DataFrame:
    """The whole risk study from a CSV hit table and per-cohort populations."""
    hits = read_hit_table(spark, path, count_column, cohort_column)
    return report_from_states(states_from_hits(hits, populations), k)
