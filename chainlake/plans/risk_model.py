"""What makes a hack likelier: a logistic model over all projects, fitted with Spark's machine learning."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TERMS = "term string, odds_ratio double"
PLAIN = ["hacked_before", "audited", "age_years"]
GROUPS = ["chain", "category"]


def project_features(projects: DataFrame, incidents: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per project launched by ``cutoff``: its terms as of that day, and whether it was ``hit`` later."""
    later = F.col("incident_date") > F.lit(cutoff)
    hacks = (incidents.where("project_id is not null and incident_date is not null").groupBy("project_id")
             .agg(F.max(later).alias("hit"), F.max(~later).alias("before")))
    number = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c)
    return (projects.where(F.col("launched_on") <= F.lit(cutoff)).join(hacks, "project_id", "left")
            .select(number("hit"), number("before").alias("hacked_before"), number("audited"),
                    (F.date_diff(F.lit(cutoff), "launched_on") / 365).alias("age_years"), *GROUPS))


def risk_drivers(spark: SparkSession, projects: DataFrame, incidents: DataFrame, window_days: int = 365) -> DataFrame:
    """Odds ratio of each term for a hack in the last ``window_days``, the other terms being equal.

    Weights carry a penalty of half their square, so that terms with few projects stay near
    1; the intercept has none.  No rows if all or no projects were hit.
    """
    latest = incidents.agg(F.max("incident_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], TERMS)
    rows = project_features(projects, incidents, latest - dt.timedelta(days=window_days))
    n, hit = rows.agg(F.count("*"), F.coalesce(F.sum("hit"), F.lit(0.0))).first()
    if hit in (0, n):
        return spark.createDataFrame([], TERMS)
    coded = [f"{g}_terms" for g in GROUPS]
    indexer = StringIndexer(inputCols=GROUPS, outputCols=[f"{g}_index" for g in GROUPS], handleInvalid="keep")
    model = Pipeline(stages=[
        indexer, OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=coded, dropLast=False),
        VectorAssembler(inputCols=[*PLAIN, *coded], outputCol="features"),
        # the library averages the loss over the rows, so the penalty is averaged too
        LogisticRegression(labelCol="hit", regParam=1 / n, standardization=False, tol=1e-13, maxIter=1000),
    ]).fit(rows)
    names = list(PLAIN)
    for group, values in zip(GROUPS, model.stages[0].labelsArray):
        names += [f"{group}={v}" for v in values] + [None]  # the last place is that of missing values
    fitted = model.stages[-1]
    weights = [("intercept", fitted.intercept), *zip(names, fitted.coefficients.toArray())]
    return spark.createDataFrame([(name, math.exp(w)) for name, w in weights if name], TERMS)
