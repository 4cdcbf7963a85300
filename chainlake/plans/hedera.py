"""Hedera: landing blocks and transactions, detail lookups, and daily usage.

Transactions carry no block number; a transaction belongs to the block whose consensus
time range holds it.  Detail records (topic messages, token and contract state, contract
results, call traces, state proofs) are either version histories, matched to transactions
with an as-of join, or landed REST responses keyed by the transaction, matched with equi
joins.  All times are compared as exact ``long`` nanoseconds.

Repeated landing rows are copies: blocks repeat by ``number``, transactions by
``consensus_timestamp``, token versions by (token, modified time), contract versions by
(contract, valid-from time), slot writes by (contract, slot, time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.amounts import sum_in_units
from chainlake.functions.calendar import fill_calendar
from chainlake.functions.json import is_complete_json, is_json_object
from chainlake.functions.timestamps import consensus_date, consensus_ns
from chainlake.functions.tokens import HEDERA_PARTITION_SIZE, hedera_partition
from chainlake.operators.joins import asof_join, interval_join
from chainlake.operators.ranking import position_by, position_within
from chainlake.operators.records import distinct_copies

SUCCESS = "SUCCESS"

# Transaction names whose entity is looked up in each detail table.
MESSAGE_NAMES = ["CONSENSUSSUBMITMESSAGE"]
TOKEN_NAMES = ["TOKENBURN", "TOKENCREATION", "TOKENDELETION", "TOKENFEESCHEDULEUPDATE", "TOKENMINT",
               "TOKENPAUSE", "TOKENUNPAUSE", "TOKENUPDATE", "TOKENWIPE"]
CONTRACT_NAMES = ["CONTRACTCREATEINSTANCE", "CONTRACTUPDATEINSTANCE", "CONTRACTDELETEINSTANCE"]
CONTRACT_STATE_NAMES = CONTRACT_NAMES + ["CONTRACTCALL"]
CONTRACT_RESULT_NAMES = ["CONTRACTCREATEINSTANCE", "CONTRACTCALL", "ETHEREUMTRANSACTION"]
CONTRACT_CALL_NAMES = ["CONTRACTCALL", "ETHEREUMTRANSACTION"]
CONTRACT_CREATE = "CONTRACTCREATEINSTANCE"

HBAR_DECIMALS = 8                        # 1 hbar = 10^8 tinybars
NETWORK, SLUG, FEE_TOKEN = "HEDERA", "hedera", "HBAR"
HOUR_NS = 3_600 * 1_000_000_000          # default as-of bucket: one hour of consensus time

LEGS_SCHEMA = "array<struct<account:string,amount:bigint,is_approval:boolean>>"
TOKEN_LEGS_SCHEMA = "array<struct<token_id:string,account:string,amount:bigint,is_approval:boolean>>"
MESSAGE_SCHEMA = ("topic_id string, sequence_number bigint, message string, payer_account_id string, "
                  "running_hash string, running_hash_version bigint, chunk_info struct<number:int,total:int>")
LOG_TYPE = "struct<address:string,contract_id:string,data:string,index:bigint,topics:array<string>>"
STATE_CHANGE_TYPE = ("struct<address:string,contract_id:string,slot:string,value_read:string,"
                     "value_written:string>")
RESULT_SCHEMA = ("address string, amount bigint, call_result string, error_message string, `from` string, "
                 "function_parameters string, gas_limit bigint, gas_used bigint, result string, status string, "
                 f"`to` string, logs array<{LOG_TYPE}>, state_changes array<{STATE_CHANGE_TYPE}>")
ACTION_FIELDS = ["call_depth bigint", "call_operation_type string", "call_type string", "caller string",
                 "caller_type string", "gas bigint", "gas_used bigint", "index bigint", "input string",
                 "recipient string", "recipient_type string", "result_data string", "result_data_type string",
                 "timestamp string", "value bigint"]
ACTIONS_SCHEMA = f"actions array<struct<{','.join(f.replace(' ', ':') for f in ACTION_FIELDS)}>>"
PROOF_SCHEMA = "version bigint, record_file string, signature_files map<string,string>"

BLOCK_COLUMNS = ["number", "count", "gas_used", "size", "hapi_version", "hash", "previous_hash", "logs_bloom",
                 "name", "timestamp_from", "timestamp_to"]
TRANSACTION_COLUMNS = ["consensus_timestamp", "transaction_id", "transaction_hash", "name", "result",
                       "entity_id", "node", "charged_tx_fee", "max_fee", "memo_base64", "nonce",
                       "valid_duration_seconds", "valid_start_timestamp", "scheduled",
                       "parent_consensus_timestamp", "transfers", "token_transfers"]
TOKEN_VERSION_COLUMNS = ["modified_timestamp", "created_timestamp", "name", "symbol", "type", "decimals",
                         "total_supply", "max_supply", "supply_type", "treasury_account_id", "pause_status",
                         "deleted", "memo", "admin_key", "supply_key", "custom_fees"]
CONTRACT_VERSION_COLUMNS = ["created_timestamp", "evm_address", "file_id", "memo", "deleted",
                            "auto_renew_period", "admin_key", "bytecode", "runtime_bytecode"]


# ---------------------------------------------------------------------------- blocks and transactions

def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks once each, with nanosecond bounds and partition."""
    return (distinct_copies(blocks)
            .withColumn("from_ns", consensus_ns("timestamp_from"))
            .withColumn("to_ns", consensus_ns("timestamp_to"))
            .withColumn("partition_start", hedera_partition("number")))


def block_ingest(blocks: DataFrame) -> DataFrame:
    """One row per block with flattened bounds, nanosecond bounds, partition and position.

    A partition holds at most 3,600 blocks, so ranking inside it is a bounded window.
    """
    b = position_by(distinct_blocks(blocks), "partition_start", ["number"])
    return b.select(*BLOCK_COLUMNS, "from_ns", "to_ns", "partition_start", "position")


def broken_block_links(blocks: DataFrame) -> DataFrame:
    """Blocks whose ``previous_hash`` is not the hash of the block numbered one lower.

    An equi join on ``number - 1``: no global ordering window.
    """
    b = distinct_copies(blocks, ["number", "hash", "previous_hash"])
    prev = b.select((F.col("number") + 1).alias("number"), F.col("number").alias("prev_number"),
                    F.col("hash").alias("prev_hash"))
    return (b.join(prev, "number", "inner")
            .where(~F.col("previous_hash").eqNullSafe(F.col("prev_hash")))
            .select("number", "previous_hash", "prev_number", "prev_hash"))


def distinct_transactions(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Transactions once each (rows sharing a consensus timestamp are copies), projected first."""
    return distinct_copies(txns, None if columns is None else ["consensus_timestamp", *columns])


def in_blocks(txns: DataFrame, blocks: DataFrame, columns: list[str] | None = None, bucket_ns: int | None = None) -> DataFrame:
    """Transactions once each, beside the number and partition of the block whose time range holds them."""
    b = distinct_copies(blocks, ["number", "timestamp_from", "timestamp_to"]).select(
        F.col("number").alias("block_number"), consensus_ns("timestamp_from").alias("from_ns"),
        consensus_ns("timestamp_to").alias("to_ns"), hedera_partition("number").alias("partition_start"))
    t = distinct_transactions(txns, columns).withColumn("consensus_ns", consensus_ns("consensus_timestamp"))
    return interval_join(t, "consensus_ns", b, "from_ns", "to_ns", bucket_ns)


def transaction_ingest(txns: DataFrame, blocks: DataFrame, bucket_ns: int | None = None) -> DataFrame:
    """Every transaction (failed ones too) assigned to the block whose time range holds it.

    An interval join on nanoseconds, bucketed by ``bucket_ns`` (default: about the median
    block length).  Positions follow consensus order inside each 3,600-block partition,
    ranked per block and offset by the earlier blocks' sizes.
    """
    # rows per block from the timestamps alone: a one-column scan instead of a second wide join
    sizes = (in_blocks(txns, blocks, [], bucket_ns).groupBy("partition_start", "block_number")
             .agg(F.count(F.lit(1)).alias("_group_rows")))
    ranked = position_within(in_blocks(txns, blocks, None, bucket_ns), "partition_start", "block_number", ["consensus_ns"], group_sizes=sizes)
    return ranked.select(*TRANSACTION_COLUMNS, "consensus_ns", "block_number", "partition_start", "position")


def _successful(txns: DataFrame, names: list[str] | None = None) -> DataFrame:
    t = txns.where(F.col("result") == SUCCESS)
    return t.where(F.col("name").isin(names)) if names else t


# ---------------------------------------------------------------------------- version histories (as-of)

def _entity_probes(txns: DataFrame, names: list[str], key: str) -> DataFrame:
    return (_successful(txns, names).where(F.col("entity_id").isNotNull())
            .select(F.col("entity_id").alias(key), "consensus_timestamp").distinct()
            .withColumn("_probe_ns", consensus_ns("consensus_timestamp")))


def _token_asof(txns: DataFrame, versions: DataFrame, bucket_ns: int) -> DataFrame:
    probes = _entity_probes(txns, TOKEN_NAMES, "token_id")
    v = versions.withColumn("_version_ns", consensus_ns("modified_timestamp"))
    return asof_join(probes, "_probe_ns", v, "_version_ns", ["token_id"], TOKEN_VERSION_COLUMNS, bucket_ns)


def token_snapshot_ingest(txns: DataFrame, versions: DataFrame, bucket_ns: int = HOUR_NS) -> DataFrame:
    """The token's full state as of every successful token transaction (one row per probe)."""
    j = _token_asof(txns, versions, bucket_ns)
    return j.where(F.col("version").isNotNull()).select(
        "token_id", "consensus_timestamp", *(F.col(f"version.{c}").alias(c) for c in TOKEN_VERSION_COLUMNS))


def token_probes_without_version(txns: DataFrame, versions: DataFrame, bucket_ns: int = HOUR_NS) -> DataFrame:
    """Token transactions that precede every known version of their token."""
    return _token_asof(txns, versions, bucket_ns).where(F.col("version").isNull()).select(
        "token_id", "consensus_timestamp")


def _contract_asof(txns: DataFrame, versions: DataFrame, bucket_ns: int) -> DataFrame:
    probes = _entity_probes(txns, CONTRACT_NAMES, "contract_id")
    v = versions.withColumn("_version_ns", consensus_ns("timestamp_from"))
    return asof_join(probes, "_probe_ns", v, "_version_ns", ["contract_id"],
                     ["timestamp_from", *CONTRACT_VERSION_COLUMNS], bucket_ns)


def contract_snapshot_ingest(txns: DataFrame, versions: DataFrame, bucket_ns: int = HOUR_NS) -> DataFrame:
    """The contract's state as of every successful create, update or delete of it."""
    j = _contract_asof(txns, versions, bucket_ns)
    return j.where(F.col("version").isNotNull()).select(
        "contract_id", "consensus_timestamp", F.col("version.timestamp_from").alias("valid_from"),
        *(F.col(f"version.{c}").alias(c) for c in CONTRACT_VERSION_COLUMNS))


def contract_probes_without_version(txns: DataFrame, versions: DataFrame, bucket_ns: int = HOUR_NS) -> DataFrame:
    """Contract create/update/delete transactions that precede every known version of their contract."""
    return _contract_asof(txns, versions, bucket_ns).where(F.col("version").isNull()).select(
        "contract_id", "consensus_timestamp")


def contract_state_ingest(txns: DataFrame, slot_writes: DataFrame, bucket_ns: int = HOUR_NS,
                          probes_per_task: int = 1_000_000) -> DataFrame:
    """Every written storage slot's value as of each successful create, update, delete or call.

    Probes are paired only with slots already written by then (an equi join on the
    contract with a time residual), then resolved by an as-of join on (contract, slot).  A
    contract with more than ``probes_per_task`` probes has them dealt over several tasks, each
    with its own copy of the contract's slots.
    """
    probes = _entity_probes(txns, CONTRACT_STATE_NAMES, "contract_id")
    writes = slot_writes.withColumn("_version_ns", consensus_ns("timestamp"))
    first = writes.groupBy("contract_id", "slot").agg(F.min("_version_ns").alias("_first_ns"))
    # at most one row for every probes_per_task probes
    busy = F.broadcast(probes.groupBy("contract_id").count().where(F.col("count") > probes_per_task)
                       .select("contract_id", F.ceil(F.col("count") / probes_per_task).cast("int").alias("_tasks")))
    tasks = F.coalesce("_tasks", F.lit(1))
    dealt = probes.join(busy, "contract_id", "left").withColumn("_task", F.pmod(F.xxhash64("consensus_timestamp"), tasks).cast("int"))
    copies = first.join(busy, "contract_id", "left").withColumn("_task", F.explode(F.sequence(F.lit(0), tasks - 1)))
    pairs = (dealt.drop("_tasks").join(copies.drop("_tasks"), ["contract_id", "_task"]).where(F.col("_probe_ns") >= F.col("_first_ns"))
             .drop("_first_ns", "_task"))
    j = asof_join(pairs, "_probe_ns", writes, "_version_ns", ["contract_id", "slot"],
                  ["value", "address", "timestamp"], bucket_ns)
    return j.where(F.col("version").isNotNull()).select(
        "contract_id", "consensus_timestamp", "slot", F.col("version.value").alias("value"),
        F.col("version.address").alias("address"), F.col("version.timestamp").alias("timestamp"))


def token_supply_daily(txns: DataFrame, versions: DataFrame, bucket_ns: int = HOUR_NS) -> DataFrame:
    """End-of-day total supply and state per token, from the snapshots at its transactions."""
    s = (token_snapshot_ingest(txns, versions, bucket_ns)
         .withColumn("_ns", consensus_ns("consensus_timestamp"))
         .withColumn("date", consensus_date("consensus_timestamp")))
    last = F.max_by(F.struct("total_supply", "pause_status", "deleted"), "_ns")
    return (s.groupBy("token_id", "date").agg(last.alias("_l"), F.count(F.lit(1)).alias("transactions"))
            .select("token_id", "date", F.col("_l.total_supply").try_cast("decimal(38,0)").alias("total_supply"),
                    F.col("_l.pause_status").alias("pause_status"), F.col("_l.deleted").alias("deleted"),
                    "transactions"))


# ---------------------------------------------------------------------------- landed lookup responses

def usable_responses(responses: DataFrame, kind: str, keys: DataFrame) -> DataFrame:
    """For each of ``keys`` (column ``request_key``), the body of its best usable response of one kind.

    Usable: status 200 and a body that parses completely as a JSON object.  Of several,
    the latest ``fetched_at`` wins, then the highest ``attempt``.  Responses are matched with
    the keys first, so bodies that nobody asks for are never parsed; the choice among the rest
    needs no further shuffle.
    """
    wanted = responses.where((F.col("kind") == kind) & (F.col("http_status") == 200) & F.col("body").isNotNull())
    return (wanted.join(keys, "request_key", "left_semi").where(is_json_object("body"))
            .groupBy("request_key").agg(F.max_by("body", F.struct("fetched_at", "attempt")).alias("body")))


def message_keys(txns: DataFrame) -> DataFrame:
    return _successful(txns, MESSAGE_NAMES).select("consensus_timestamp").distinct()


def message_ingest(txns: DataFrame, responses: DataFrame) -> DataFrame:
    """Topic messages of successful submit transactions, from landed responses."""
    keys = message_keys(txns).withColumn("request_key", F.col("consensus_timestamp"))
    j = keys.join(usable_responses(responses, "message", keys), "request_key")
    m = F.from_json("body", MESSAGE_SCHEMA)
    return j.select("consensus_timestamp", consensus_ns("consensus_timestamp").alias("consensus_ns"),
                    m["topic_id"].alias("topic_id"), m["sequence_number"].alias("sequence_number"),
                    m["message"].alias("message"), m["payer_account_id"].alias("payer_account_id"),
                    m["running_hash"].alias("running_hash"),
                    m["running_hash_version"].alias("running_hash_version"),
                    m["chunk_info"]["number"].alias("chunk_number"), m["chunk_info"]["total"].alias("chunk_total"))


def contract_result_keys(txns: DataFrame) -> DataFrame:
    return (_successful(txns, CONTRACT_RESULT_NAMES).where(F.col("entity_id").isNotNull())
            .select(F.col("entity_id").alias("contract_id"), F.col("consensus_timestamp").alias("timestamp"))
            .distinct())


def _result_key() -> Column:
    return F.concat(F.col("contract_id"), F.lit("@"), F.col("timestamp"))


def contract_result_ingest(txns: DataFrame, responses: DataFrame) -> DataFrame:
    """Execution result of each successful contract create, call or Ethereum transaction."""
    keys = contract_result_keys(txns).withColumn("request_key", _result_key())
    j = keys.join(usable_responses(responses, "contract_result", keys), "request_key")
    body = F.from_json("body", RESULT_SCHEMA)
    fields = ["address", "amount", "call_result", "error_message", "from", "function_parameters", "gas_limit",
              "gas_used", "result", "status", "to", "logs", "state_changes"]
    return j.select("contract_id", "timestamp", *(body[f].alias(f) for f in fields))


def contract_logs(txns: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per event log of a contract result."""
    r = contract_result_ingest(txns, responses)
    e = r.select("contract_id", "timestamp", F.explode("logs").alias("_e"))
    return e.select("contract_id", "timestamp", F.col("_e.index").alias("log_index"),
                    F.col("_e.address").alias("log_address"), F.col("_e.contract_id").alias("log_contract_id"),
                    F.col("_e.data").alias("data"), F.col("_e.topics").alias("topics"),
                    F.get(F.col("_e.topics"), 0).alias("topic0"))


def contract_state_changes(txns: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per storage change reported in a contract result."""
    r = contract_result_ingest(txns, responses)
    e = r.select("contract_id", "timestamp", F.posexplode("state_changes").alias("change_index", "_e"))
    return e.select("contract_id", "timestamp", F.col("change_index").cast("int"),
                    F.col("_e.address").alias("address"), F.col("_e.contract_id").alias("changed_contract_id"),
                    F.col("_e.slot").alias("slot"), F.col("_e.value_read").alias("value_read"),
                    F.col("_e.value_written").alias("value_written"))


def contract_action_keys(txns: DataFrame) -> DataFrame:
    return (_successful(txns, CONTRACT_RESULT_NAMES).where(F.col("entity_id").isNotNull())
            .select("transaction_id").distinct())


def contract_action_ingest(txns: DataFrame, responses: DataFrame) -> DataFrame:
    """Call-trace actions of successful contract transactions, one row per action."""
    keys = contract_action_keys(txns).withColumn("request_key", F.col("transaction_id"))
    j = keys.join(usable_responses(responses, "contract_actions", keys), "request_key")
    e = j.select("transaction_id", F.explode(F.from_json("body", ACTIONS_SCHEMA)["actions"]).alias("_e"))
    order = ["timestamp", "index", "call_depth", "call_operation_type", "call_type", "caller", "caller_type",
             "gas", "gas_used", "input", "recipient", "recipient_type", "result_data", "result_data_type", "value"]
    return e.select("transaction_id", *(F.col(f"_e.{c}").alias(c) for c in order))


def state_proof_keys(txns: DataFrame) -> DataFrame:
    return _successful(txns).select("transaction_id", "consensus_timestamp").distinct()


def state_proof_ingest(txns: DataFrame, responses: DataFrame) -> DataFrame:
    """A state proof for every successful transaction; one response serves every key of its id."""
    keys = state_proof_keys(txns).withColumn("request_key", F.col("transaction_id"))
    j = keys.join(usable_responses(responses, "state_proof", keys), "request_key")
    p = F.from_json("body", PROOF_SCHEMA)
    return j.select("transaction_id", "consensus_timestamp", p["version"].alias("version"),
                    p["record_file"].alias("record_file"), p["signature_files"].alias("signature_files"))


def lookup_audit(responses: DataFrame) -> DataFrame:
    """Per lookup kind: requests, usable, retried, truncated, not found and failed counts.

    Truncated means a 200 answer whose body is present but does not parse; a missing body
    is not a cut-off one.
    """
    r = distinct_copies(responses)
    ok200 = F.col("http_status") == 200
    valid = is_complete_json("body")
    per = r.groupBy("kind", "request_key").agg(
        F.max(ok200 & valid).alias("usable"),
        F.count_distinct("attempt").alias("attempts"),
        F.max(ok200 & F.col("body").isNotNull() & ~valid).alias("truncated"),
        F.max(F.col("http_status") == 404).alias("seen_404"))
    usable = F.col("usable")
    return per.groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(usable).alias("usable"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(F.col("truncated")).alias("truncated"),
        F.count_if(~usable & F.col("seen_404")).alias("not_found"),
        F.count_if(~usable & ~F.col("seen_404")).alias("failed"))


# ---------------------------------------------------------------------------- transfers

def _legs(txns: DataFrame, column: str, schema: str) -> DataFrame:
    t = distinct_transactions(txns, ["transaction_id", "name", "result", column])
    return t.select("consensus_timestamp", "transaction_id", "name", "result",
                    F.posexplode(F.from_json(column, schema)).alias("leg_index", "_e"))


def transfer_legs(txns: DataFrame) -> DataFrame:
    """One row per hbar transfer leg with the parent transaction's key columns."""
    return _legs(txns, "transfers", LEGS_SCHEMA).select(
        "consensus_timestamp", "transaction_id", "name", "result", F.col("leg_index").cast("int"),
        F.col("_e.account").alias("account"), F.col("_e.amount").alias("amount"),
        F.col("_e.is_approval").alias("is_approval"))


def token_transfer_legs(txns: DataFrame) -> DataFrame:
    """One row per token transfer leg with the parent transaction's key columns."""
    return _legs(txns, "token_transfers", TOKEN_LEGS_SCHEMA).select(
        "consensus_timestamp", "transaction_id", "name", "result", F.col("leg_index").cast("int"),
        F.col("_e.token_id").alias("token_id"), F.col("_e.account").alias("account"),
        F.col("_e.amount").alias("amount"), F.col("_e.is_approval").alias("is_approval"))


def token_holders(txns: DataFrame) -> DataFrame:
    """Per token and account: the change of its holdings, when they last moved and its share of the token's gains.

    Successful transactions only; holdings from before the landed history count as 0, and
    accounts whose transfers cancel out are left out.
    """
    legs = token_transfer_legs(txns).where((F.col("result") == SUCCESS) & F.col("account").isNotNull() & F.col("token_id").isNotNull())
    held = (legs.groupBy("token_id", "account")
            .agg(F.sum(F.col("amount").cast("decimal(28,0)")).cast("bigint").alias("balance"),
                 F.max_by("consensus_timestamp", consensus_ns("consensus_timestamp")).alias("last_moved"))
            .where("balance <> 0"))
    gains = (held.where("balance > 0").groupBy(F.col("token_id").alias("gaining_token"))
             .agg(F.sum(F.col("balance").cast("decimal(28,0)")).cast("double").alias("gained")))
    share = F.when(F.col("balance") > 0, F.col("balance") / F.col("gained"))
    return (held.join(gains, F.col("token_id") == F.col("gaining_token"), "left")
            .select("token_id", "account", "balance", "last_moved", share.alias("share")))


def account_daily_flow(txns: DataFrame) -> DataFrame:
    """Per account and day: hbar received, sent, net and legs of successful transactions.

    The fee collector appears in nearly every transaction; partial aggregation folds its
    legs inside each map task before the shuffle.
    """
    legs = transfer_legs(txns).where(F.col("result") == SUCCESS).withColumn(
        "date", consensus_date("consensus_timestamp"))
    amount = F.col("amount")
    received = F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("bigint")
    sent = F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0)).cast("bigint")
    return (legs.groupBy("account", "date")
            .agg(received.alias("received"), sent.alias("sent"), F.count(F.lit(1)).alias("legs"))
            .select("account", "date", "received", "sent", (F.col("received") - F.col("sent")).alias("net"),
                    "legs"))


def transfer_imbalance(txns: DataFrame) -> DataFrame:
    """Transactions whose non-empty hbar transfer list does not sum to zero."""
    t = (distinct_transactions(txns, ["transaction_id", "name", "result", "transfers"])
         .withColumn("_legs", F.from_json("transfers", LEGS_SCHEMA)))
    total = F.aggregate("_legs", F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(x["amount"], F.lit(0).cast("bigint")))
    return (t.where(F.size("_legs") > 0).withColumn("imbalance", total).where(F.col("imbalance") != 0)
            .select("consensus_timestamp", "transaction_id", "name", "result",
                    F.size("_legs").cast("int").alias("legs"), "imbalance"))


# ---------------------------------------------------------------------------- daily usage

def daily_network_metrics(txns: DataFrame) -> DataFrame:
    """Daily usage in the shape of the XRP table: payers, transactions, fees, contract calls."""
    t = distinct_transactions(txns, ["transaction_id", "result", "name", "charged_tx_fee"]).select(
        consensus_date("consensus_timestamp").alias("date"),
        F.substring_index("transaction_id", "-", 1).alias("payer"), "result", "name", "charged_tx_fee")
    ok = F.col("result") == SUCCESS
    call = ok & F.col("name").isin(CONTRACT_CALL_NAMES)
    daily = t.groupBy("date").agg(
        F.count_distinct("payer").alias("active_addresses"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(ok).alias("successful_transactions"),
        sum_in_units(F.col("charged_tx_fee"), HBAR_DECIMALS).alias("transaction_fees"),
        F.count_if(call).alias("total_contract_calls"),
        F.count_distinct(F.when(call, F.col("payer"))).alias("unique_contract_callers"),
        F.count_if(ok & (F.col("name") == CONTRACT_CREATE)).alias("new_contracts_deployed"))
    firsts = (t.where(F.col("payer").isNotNull()).groupBy("payer").agg(F.min("date").alias("date"))
              .groupBy("date").agg(F.count(F.lit(1)).alias("new_addresses")))
    metrics = [c for c in daily.columns if c != "date"]
    days = fill_calendar(daily, metrics).join(firsts, "date", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return days.select(
        "date", F.lit(NETWORK).alias("network"), F.lit(SLUG).alias("slug"),
        zero("active_addresses").alias("active_addresses"), zero("new_addresses").alias("new_addresses"),
        (zero("active_addresses") - zero("new_addresses")).alias("returning_addresses"),
        zero("total_transactions").alias("total_transactions"),
        zero("successful_transactions").alias("successful_transactions"),
        (zero("total_transactions") - zero("successful_transactions")).alias("unsuccessful_transactions"),
        F.coalesce(F.col("transaction_fees"), F.lit(0).cast("decimal(38,8)")).cast("decimal(38,8)")
        .alias("transaction_fees"),
        F.lit(FEE_TOKEN).alias("transaction_fee_token"),
        zero("total_contract_calls").alias("total_contract_calls"),
        zero("unique_contract_callers").alias("unique_contract_callers"),
        zero("new_contracts_deployed").alias("new_contracts_deployed"))


def node_fees_daily(txns: DataFrame) -> DataFrame:
    """Per day and submitting node: transactions, failures, fees and share of the day's load."""
    t = (distinct_transactions(txns, ["node", "result", "charged_tx_fee"])
         .withColumn("date", consensus_date("consensus_timestamp")))
    per = t.groupBy("date", "node").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(~F.col("result").eqNullSafe(SUCCESS)).alias("failed"),
        F.coalesce(F.sum("charged_tx_fee"), F.lit(0)).cast("bigint").alias("charged_fees"))
    day = Window.partitionBy("date")
    return per.withColumn("share", (F.col("transactions") / F.sum("transactions").over(day)).cast("double"))


ACCEPTANCE_TEST = "acceptance test"


def acceptance_test_load(txns: DataFrame) -> DataFrame:
    """Per day and transaction name: how many transactions, and how much of their fees, are acceptance tests.

    Acceptance tests say so in their memo.  The memo's bytes are searched, since they need not
    be valid text; a memo that is not valid base64 marks an ordinary transaction.
    """
    t = distinct_transactions(txns, ["name", "charged_tx_fee", "memo_base64"])
    memo = F.try_to_binary("memo_base64", F.lit("base64"))
    test = F.coalesce(F.contains(memo, F.encode(F.lit(ACCEPTANCE_TEST), "UTF-8")), F.lit(False))
    fee = F.col("charged_tx_fee")
    return (t.select(consensus_date("consensus_timestamp").alias("date"), "name", fee, test.alias("test"))
            .groupBy("date", "name").agg(
                F.count(F.lit(1)).alias("transactions"), F.count_if("test").alias("acceptance_tests"),
                (F.count_if("test") / F.count(F.lit(1))).alias("test_share"), F.coalesce(F.sum(fee), F.lit(0)).cast("bigint").alias("charged_fees"),
                F.coalesce(F.sum(F.when(F.col("test"), fee)), F.lit(0)).cast("bigint").alias("test_fees")))


# ---------------------------------------------------------------------------- landed-data invariants

BLOCK_REQUIRED = ["number", "count", "timestamp_from", "timestamp_to"]
TRANSACTION_REQUIRED = ["consensus_timestamp", "transaction_id", "name", "result", "node", "scheduled", "transaction_hash",
                        "valid_start_timestamp"]


def _any(conditions: list[Column]) -> Column:
    return F.greatest(*[F.coalesce(c, F.lit(False)) for c in conditions])


def raw_invariant_checks(blocks: DataFrame, txns: DataFrame, bucket_ns: int | None = None) -> DataFrame:
    """Broken rules per partition of landed blocks and of the transactions they hold, with violation counts.

    Rules: block_count (distinct blocks differ from 3,600, except in the last partition;
    the count is the shortfall or excess), negative_height, null_required (a field that later
    steps rely on is missing), nonpositive_time (a block bound, consensus or start time at or
    before 0), bad_duration (validity <= 0 s) and bad_transaction_id (fewer than two '-').  A
    row that breaks a rule in several fields counts once.  One aggregation per table.
    """
    b = (distinct_copies(blocks).withColumn("partition_start", hedera_partition("number")))
    block_rules = b.groupBy("partition_start").agg(
        F.count_distinct("number").alias("_n"),
        F.count_if(F.col("number") < 0).alias("negative_height"),
        F.count_if(_any([F.col(c).isNull() for c in BLOCK_REQUIRED])).alias("null_required"),
        F.count_if(_any([consensus_ns(c) <= 0 for c in ("timestamp_from", "timestamp_to")])).alias("nonpositive_time"))
    last = Window.partitionBy()
    block_rules = block_rules.withColumn(
        "block_count",
        F.when(F.col("partition_start") == F.max("partition_start").over(last), F.lit(0))
        .otherwise(F.abs(F.col("_n") - F.lit(HEDERA_PARTITION_SIZE))))
    t = in_blocks(txns, blocks, [*TRANSACTION_REQUIRED[1:], "valid_duration_seconds"], bucket_ns)
    tx_rules = t.groupBy("partition_start").agg(
        F.count_if(_any([F.col(c).isNull() for c in TRANSACTION_REQUIRED])).alias("null_required"),
        F.count_if(_any([F.col("consensus_ns") <= 0, consensus_ns("valid_start_timestamp") <= 0])).alias("nonpositive_time"),
        F.count_if(F.col("valid_duration_seconds") <= 0).alias("bad_duration"),
        F.count_if(F.size(F.split("transaction_id", "-")) < 3).alias("bad_transaction_id"))
    rules = ["block_count", "negative_height", "null_required", "nonpositive_time", "bad_duration",
             "bad_transaction_id"]

    def melt(df: DataFrame) -> DataFrame:
        present = [r for r in rules if r in df.columns]
        pairs = F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
                          for r in present))
        return df.select("partition_start", F.inline(pairs))

    both = melt(block_rules).unionByName(melt(tx_rules))
    return (both.groupBy("partition_start", "rule").agg(F.sum("violations").alias("violations"))
            .where(F.col("violations") > 0))


def block_time_daily(blocks: DataFrame) -> DataFrame:
    """Per UTC day of block start: blocks, transactions, gas and block duration (mean, max) in seconds."""
    b = distinct_blocks(blocks)
    seconds = ((F.col("to_ns") - F.col("from_ns") + 1) / F.lit(1e9)).cast("double")
    return (b.select(consensus_date("timestamp_from").alias("date"), seconds.alias("s"), "count", "gas_used")
            .groupBy("date").agg(F.count(F.lit(1)).alias("blocks"),
                                 F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("transactions"),
                                 F.coalesce(F.sum("gas_used"), F.lit(0)).cast("bigint").alias("gas_used"),
                                 F.avg("s").alias("mean_seconds"), F.max("s").alias("max_seconds")))


def contract_call_daily(txns: DataFrame, responses: DataFrame) -> DataFrame:
    """Per UTC day and contract: executions, distinct calling addresses, failures and gas used."""
    r = contract_result_ingest(txns, responses).withColumn("date", consensus_date("timestamp"))
    return r.groupBy("date", "contract_id").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_distinct("from").alias("callers"),
        F.count_if(~F.col("result").eqNullSafe(SUCCESS)).alias("failed"),
        F.coalesce(F.sum("gas_used"), F.lit(0)).cast("bigint").alias("gas_used"))
