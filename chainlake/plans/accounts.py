"""Which party Stellar accounts stem from: every account is created and funded by an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.plans import stellar
from chainlake.session import fresh_dir


def creations(operations: DataFrame) -> DataFrame:
    """Each created account once, from its first successful creation: ``account``, ``token``, ``creator``, ``created_at``."""
    details = F.col("details")
    made = (operations.where((F.col("type") == "create_account") & F.col("transaction_successful"))
            .select(details["account"].alias("account"), "token", details["funder"].alias("creator"), "created_at")
            .where("account is not null and creator is not null"))
    return (made.groupBy("account").agg(F.min(F.struct("token", "creator", "created_at")).alias("first"))
            .select("account", "first.*"))


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def account_origins(spark: SparkSession, ledgers: DataFrame, pages: DataFrame) -> DataFrame:
    """Per created account: its creator, the first creator of its line, and how many accounts share that origin.

    An account's line goes on through its creator only if that one was created earlier, so
    lines have no loops.  Each round doubles the distance every account has looked up its
    line, so a line of a million accounts takes 20 joins.
    """
    made = _stored(spark, creations(stellar.operation_ingest(ledgers, pages)), "account-creations")
    above = made.select(F.col("account").alias("creator"), F.col("token").alias("created_before"))
    has_above = F.coalesce(F.col("created_before") < F.col("token"), F.lit(False))
    lines = made.join(above, "creator", "left").select(
        "account", F.when(has_above, F.col("creator")).otherwise(F.col("account")).alias("top"), has_above.cast("int").alias("steps"))
    while True:
        lines = _stored(spark, lines, "account-lines")
        further = lines.where("steps > 0").select(F.col("account").alias("top"), F.col("top").alias("next_top"), F.col("steps").alias("more"))
        if lines.join(further, "top", "left_semi").isEmpty():
            break
        lines = lines.join(further, "top", "left").select(
            "account", F.coalesce("next_top", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
    origins = made.select(F.col("account").alias("top"), F.col("creator").alias("origin"))
    traced = lines.join(origins, "top").select("account", "origin", (F.col("steps") + 1).alias("generation"))
    return (made.join(traced, "account").join(traced.groupBy("origin").agg(F.count("*").alias("origin_accounts")), "origin")
            .select("account", "creator", "created_at", "origin", "generation", "origin_accounts"))
