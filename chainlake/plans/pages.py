"""Landed REST answers into tables, and where list reads broke off.

An answer counts when its status is 200 and its body is one complete JSON object.  Reads
overlap and are retried, so a record can arrive several times; the copy fetched last holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.json import is_json_object
from chainlake.functions.tokens import LEDGER_TOKEN_STEP, STELLAR_PARTITION_SIZE, order_of, token_of
from chainlake.operators.records import flatten
from chainlake.plans import hedera, stellar

BLOCK_RECORD = """struct<number: bigint, count: bigint, gas_used: bigint, size: bigint, hapi_version: string, hash: string,
    previous_hash: string, logs_bloom: string, name: string, timestamp: struct<`from`: string, `to`: string>>"""
# The two transfer lists are read as strings, which keeps their JSON text as it came.
TRANSACTION_RECORD = """struct<consensus_timestamp: string, transaction_id: string, transaction_hash: string, name: string,
    result: string, entity_id: string, node: string, charged_tx_fee: bigint, max_fee: bigint, memo_base64: string,
    nonce: bigint, valid_duration_seconds: bigint, valid_start_timestamp: string, scheduled: boolean,
    parent_consensus_timestamp: string, transfers: string, token_transfers: string>"""
LEDGER_RECORD = """struct<id: string, paging_token: string, hash: string, prev_hash: string, sequence: bigint,
    successful_transaction_count: bigint, failed_transaction_count: bigint, operation_count: bigint,
    tx_set_operation_count: bigint, closed_at: string, total_coins: string, fee_pool: string, base_fee_in_stroops: bigint,
    base_reserve_in_stroops: bigint, max_tx_set_size: bigint, protocol_version: bigint, header_xdr: string>"""
TRADE_RECORD = """struct<id: string, paging_token: string, ledger_close_time: string, trade_type: string, base_offer_id: string,
    base_account: string, base_amount: string, base_asset_type: string, base_asset_code: string, base_asset_issuer: string,
    base_liquidity_pool_id: string, liquidity_pool_fee_bp: bigint, counter_offer_id: string, counter_account: string,
    counter_amount: string, counter_asset_type: string, counter_asset_code: string, counter_asset_issuer: string,
    base_is_seller: boolean, price: struct<n: string, d: string>>"""
WHOLE = (1 << 63) - 1  # place of a plain token, which comes after all of its orders
NEXT_LINK = {"hedera": "$.links.next", "stellar": "$._links.next.href"}


def _usable() -> Column:
    return F.coalesce(F.col("http_status") == 200, F.lit(False)) & is_json_object("body")


def _latest(pages: DataFrame, kind: str, records: Column, key: str) -> DataFrame:
    """The fields of each record of one kind of page, once per ``key``."""
    r = pages.where((F.col("kind") == kind) & _usable()).select("fetched_at", F.explode(records).alias("r"))
    last = r.where(F.col(f"r.{key}").isNotNull()).groupBy(f"r.{key}").agg(F.max_by("r", "fetched_at").alias("r"))
    return flatten(last.select("r.*"))


def hedera_blocks(pages: DataFrame) -> DataFrame:
    """Blocks of the landed answers, in the shape of the block table."""
    return _latest(pages, "block", F.array(F.from_json("body", BLOCK_RECORD)), "number").select(*hedera.BLOCK_COLUMNS)


def hedera_transactions(pages: DataFrame) -> DataFrame:
    """Transactions of the landed list pages, in the shape of the transaction table."""
    body = F.from_json("body", f"struct<transactions: array<{TRANSACTION_RECORD}>>")
    return _latest(pages, "transactions", body["transactions"], "consensus_timestamp").select(*hedera.TRANSACTION_COLUMNS)


def stellar_ledgers(pages: DataFrame) -> DataFrame:
    """Ledgers of lists read by cursor, in the shape of the ledger table."""
    return _latest(pages, "ledgers", _embedded(LEDGER_RECORD), "id").select(*stellar.LEDGER_COLUMNS)


def stellar_trades(pages: DataFrame) -> DataFrame:
    """Trades of lists read by cursor, in the shape of the trade table."""
    found = _latest(pages, "trades", _embedded(TRADE_RECORD), "id")
    return (found.withColumns({c: F.col(c).try_cast("bigint") for c in ("price_n", "price_d")})
            .select(*stellar.TRADE_COLUMNS))


def _embedded(record: str) -> Column:
    return F.from_json("body", f"struct<_embedded: struct<records: array<{record}>>>")["_embedded"]["records"]


def unanswered_requests(pages: DataFrame) -> DataFrame:
    """``kind`` and ``url`` of every request without a usable answer."""
    return (pages.groupBy("kind", "url").agg(F.max(_usable()).alias("answered"))
            .where("not answered").select("kind", "url"))


def _landed(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return {name: spark.read.schema(table.schema).parquet(f"{folder}/{name}.parquet") for name, table in tables.items()}


def land_hedera(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Writes blocks, transactions and unanswered requests as tables below ``folder``.

    Returns the transactions with their blocks.  ``folder`` must not hold these tables yet.
    """
    tables = _landed(spark, {"hedera_blocks": hedera_blocks(pages), "hedera_txns": hedera_transactions(pages),
                             "unanswered_requests": unanswered_requests(pages)}, folder)
    return hedera.transaction_ingest(tables["hedera_txns"], tables["hedera_blocks"])


def land_stellar(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Writes ledgers, trades and unanswered requests as tables below ``folder``.

    Returns the trades with their ledger partitions; those after the last ledger read are
    left for a later run.  ``folder`` must not hold these tables yet.
    """
    tables = _landed(spark, {"stellar_ledgers": stellar_ledgers(pages), "stellar_trades": stellar_trades(pages),
                             "unanswered_requests": unanswered_requests(pages)}, folder)
    return stellar.trade_ingest(tables["stellar_ledgers"], tables["stellar_trades"])


def unfinished_reads(hedera_pages: DataFrame, stellar_pages: DataFrame) -> DataFrame:
    """Where list reads broke off: urls that were asked for or linked to, but never answered.

    Every landed row tells of its own url and, if usable, of the next one; one aggregation
    by url brings both together.
    """
    own_host = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*", 0)

    def seen(pages: DataFrame, chain: str) -> DataFrame:
        link = F.when(F.col("answered"), F.get_json_object("body", NEXT_LINK[chain]))
        link = F.when(link.startswith("/"), F.concat(own_host, link)).otherwise(link)
        urls = F.array(F.struct(F.col("url"), F.lit(True).alias("asked"), F.col("answered")),
                       F.struct(link.alias("url"), F.lit(False).alias("asked"), F.lit(False).alias("answered")))
        return (pages.withColumn("answered", _usable())
                .select(F.lit(chain).alias("chain"), "kind", F.inline(urls)).where("url <> ''"))

    return (seen(hedera_pages, "hedera").unionByName(seen(stellar_pages, "stellar")).groupBy("chain", "url")
            .agg(F.max("answered").alias("answered"), F.max("asked").alias("asked"),
                 F.coalesce(F.min(F.when(F.col("asked"), F.col("kind"))), F.min("kind")).alias("kind"))
            .where("not answered")
            .select("chain", "url", "kind", F.when(F.col("asked"), "failed").otherwise("not_asked").alias("reason")))


def _place(token: Column) -> Column:
    """A paging token as a value that sorts in list order; null if it is no token."""
    return F.when(token_of(token).isNotNull(), F.struct(
        token_of(token).alias("token"), F.coalesce(order_of(token).cast("bigint"), F.lit(WHOLE)).alias("order")))


def _text(place: str) -> Column:
    token = F.col(f"{place}.token").cast("string")
    return F.when(F.col(f"{place}.order") == WHOLE, token).otherwise(F.concat(token, F.lit("-"), F.col(f"{place}.order").cast("string")))


def cursor_read_gaps(pages: DataFrame) -> DataFrame:
    """Stretches of the lists read by cursor that no answered page covers: ``kind``, ``resume_after`` and ``stop_at``.

    A page covers what lies after its cursor, through its last record.  The stretch after the
    last page counts (with no ``stop_at``) only if a read there was asked for and failed, and
    one between ledger pages only if a ledger fits in.  Pages are compared within runs of
    ledgers; one row for each run carries the cover of the runs before it.
    """
    tokens = F.filter(F.transform(_embedded("struct<paging_token: string>"), lambda r: _place(r["paging_token"])), lambda t: t.isNotNull())
    reads = (pages.select("kind", "url", _place(F.regexp_extract("url", "cursor=([^&]*)", 1)).alias("start"),
                          _usable().alias("answered"), F.when(_usable(), F.array_max(tokens)).alias("end"))
             .where("start is not null").groupBy("kind", "url", "start")
             .agg(F.max("answered").alias("answered"), F.max("end").alias("end")))
    covers = F.coalesce(F.col("end") > F.col("start"), F.lit(False))
    kinds = reads.groupBy("kind").agg(F.min("start").alias("start"), F.max(F.when(covers, F.col("end"))).alias("end"),
                                      F.max(F.when(~F.col("answered"), F.col("start"))).alias("failed"))
    run = F.expr(f"start.token div {STELLAR_PARTITION_SIZE * LEDGER_TOKEN_STEP}")
    cover = (reads.where(covers).select("kind", "start", "end")
             .unionByName(kinds.select("kind", "start", F.col("start").alias("end"))).withColumn("run", run))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = (cover.groupBy("kind", "run").agg(F.max("end").alias("last"))
               .select("kind", "run", F.max("last").over(earlier("kind").orderBy("run")).alias("carried")))
    covered = F.greatest("carried", F.max("end").over(earlier("kind", "run").orderBy("start", "end")))
    between = (cover.join(carried, ["kind", "run"]).select("kind", covered.alias("resume"), F.col("start").alias("stop"))
               .where(F.col("stop") > F.col("resume")))
    last_ledger = F.expr(f"(stop.token - int(stop.order <> {WHOLE})) div {LEDGER_TOKEN_STEP} * {LEDGER_TOKEN_STEP}")
    between = between.where((F.col("kind") != "ledgers") | (F.struct(last_ledger.alias("token"), F.lit(WHOLE).alias("order")) > F.col("resume")))
    after = kinds.select("kind", F.greatest("start", "end").alias("resume"), "failed").where(F.col("failed") >= F.col("resume"))
    return (between.select("kind", _text("resume").alias("resume_after"), _text("stop").alias("stop_at"))
            .unionByName(after.select("kind", _text("resume").alias("resume_after"), F.lit(None).cast("string").alias("stop_at"))))
