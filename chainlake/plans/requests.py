"""The REST requests that an ingest still needs, planned from the tables landed so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.json import is_json_object
from chainlake.functions.tokens import LEDGER_TOKEN_STEP, STELLAR_PARTITION_SIZE, stellar_partition
from chainlake.plans import chains, hedera, stellar

LIST = "order=asc&limit=200"
TRADE_SEGMENTS = 10
VERSIONED = ("token", "contract", "contract_state")  # answers land in version tables, not among the responses


def hedera_lookups(txns: DataFrame, responses: DataFrame) -> DataFrame:
    """Every per-record lookup of the successful transactions: ``kind``, ``request_key``, ``path`` and ``answered``.

    Transactions list their lookups in one pass, and one join tells which have a usable
    response.  ``answered`` is null for kinds whose answers are not landed as responses.
    """
    entity, time, transaction = F.col("entity_id"), F.col("consensus_timestamp"), F.col("transaction_id")
    api = "/api/v1"

    def lookup(kind: str, names: list[str] | None, key: Column, *path: Column | str) -> Column:
        asked = F.col("name").isin(names) if names else F.lit(True)
        made = F.concat(F.lit(api), *[F.lit(p) if isinstance(p, str) else p for p in path])
        return F.when(asked, F.struct(F.lit(kind).alias("kind"), key.alias("request_key"), made.alias("path")))

    with_entity = F.when(entity.isNotNull(), transaction)
    lookups = F.array(
        lookup("message", hedera.MESSAGE_NAMES, time, "/topics/messages/", time),
        lookup("token", hedera.TOKEN_NAMES, time, "/tokens/", entity, "/?timestamp=", time),
        lookup("contract", hedera.CONTRACT_NAMES, time, "/contracts/", entity, "/?timestamp=", time),
        lookup("contract_state", hedera.CONTRACT_STATE_NAMES, time, "/contracts/", entity, "/state/?timestamp=", time),
        lookup("contract_result", hedera.CONTRACT_RESULT_NAMES, F.concat(entity, F.lit("@"), time),
               "/contracts/", entity, "/results/", time),
        lookup("contract_actions", hedera.CONTRACT_RESULT_NAMES, with_entity, "/contracts/results/", with_entity, "/actions"),
        lookup("state_proof", None, transaction, "/transactions/", transaction, "/stateproof"))
    asked = (txns.where(F.col("result") == hedera.SUCCESS).select(F.explode(lookups).alias("lookup")).select("lookup.*")
             .where("path is not null").distinct())
    usable = (responses.where((F.col("http_status") == 200) & is_json_object("body"))
              .select("kind", "request_key", F.lit(True).alias("usable")).distinct())
    answered = F.when(~F.col("kind").isin(*VERSIONED), F.coalesce("usable", F.lit(False)))
    return asked.join(usable, ["kind", "request_key"], "left").select("kind", "request_key", "path", answered.alias("answered"))


def stellar_reads(ledgers: DataFrame) -> DataFrame:
    """List reads for a ledger ingest: ``kind``, ``path``, ``partition_start`` and ``end_token`` (where to stop).

    Partitions that lack ledgers are read by cursor, records of active ledgers ledger by
    ledger, and trades in ten cursor segments per stored partition, which meet without a gap.
    """
    step = F.lit(LEDGER_TOKEN_STEP)
    no_end = F.lit(None).cast("bigint").alias("end_token")

    def by_cursor(kind: str, cursor: Column) -> Column:
        return F.concat(F.lit(f"/{kind}?cursor="), cursor.cast("string"), F.lit(f"&{LIST}")).alias("path")

    stored = ledgers.where(F.col("sequence").isNotNull())
    heights = stored.select(F.col("sequence").alias("height"))
    missing = (chains.ranges(heights, "stellar").where(F.col("stored") < STELLAR_PARTITION_SIZE)
               .select(F.lit("ledgers").alias("kind"), by_cursor("ledgers", F.col("partition_start") * step - 1), "partition_start",
                       (F.col("partition_end") * step).alias("end_token")))

    def records(active: DataFrame, *kinds: str) -> DataFrame:
        path = F.concat(F.lit("/ledgers/"), F.col("ledger").cast("string"), F.lit("/"), F.col("kind"), F.lit(f"?{LIST}&include_failed=true"))
        return (active.select("ledger", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
                .select("kind", path.alias("path"), stellar_partition("ledger").alias("partition_start"), no_end))

    bound = lambda i: F.col("lo") + F.expr(f"({i} * (hi - lo)) div {TRADE_SEGMENTS}")
    segments = F.array(*[F.struct(by_cursor("trades", bound(i)), bound(i + 1).alias("end_token")) for i in range(TRADE_SEGMENTS)])
    trades = (stored.groupBy(stellar_partition("sequence").alias("partition_start"))
              .agg((F.min("sequence") * step - 1).alias("lo"), (F.max("sequence") * step + step - 1).alias("hi"))
              .select("partition_start", F.inline(segments))
              .select(F.lit("trades").alias("kind"), "path", "partition_start", "end_token"))
    return (missing.unionByName(records(stellar.transaction_active_ledgers(stored), "transactions"))
            .unionByName(records(stellar.operation_active_ledgers(stored), "operations", "effects")).unionByName(trades))
