"""Runnable jobs: each reads the landed tables under a folder and returns its result.

Every function takes ``(spark, base)`` where ``base`` is the folder holding the landed
Parquet tables (``<base>/<table>.parquet``).  They are thin: the work is in ``plans``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.tokens import HEDERA_PARTITION_SIZE
from chainlake.plans import (accounts, chains, hedera, landing, networks, pages, requests, risk, risk_model, stellar, xrp,
                             xrp_incremental)
from chainlake.session import fresh_dir
from chainlake.sources.sinks import PARTITION_COLUMN, write_partitions
from chainlake.sources.tables import read_table, table_path
from chainlake.streaming import follow


def _landed(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a table partitioned by ``partition_start`` below the work folder and read it back."""
    path = fresh_dir(spark, name)
    write_partitions(table, path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


# ---------------------------------------------------------------------------- XRP

def _xrp(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "xrp_txns")


def xrp_transactions_parsed(spark, base):
    """Date, hash, account, result, type and fee of every distinct raw transaction."""
    return xrp.transactions_parsed(_xrp(spark, base))


def xrp_active_addresses(spark, base):
    """Distinct accounts per day over counted rows; repeats do not change a distinct count."""
    return xrp.active_addresses(_xrp(spark, base))


def xrp_first_seen_accounts(spark, base):
    """First day each account appears in a counted row (any result)."""
    return xrp.first_seen_accounts(_xrp(spark, base))


def xrp_new_addresses(spark, base):
    """Number of accounts whose first counted day is each day."""
    return xrp.new_addresses(_xrp(spark, base))


def xrp_total_transactions(spark, base):
    """Transactions and fees in whole coins per day, all types and results."""
    return xrp.total_transactions(_xrp(spark, base))


def xrp_successful_transactions(spark, base):
    """Transactions per day whose result is exactly success."""
    return xrp.successful_transactions(_xrp(spark, base))


def xrp_new_contracts_deployed(spark, base):
    """Successful escrow creations per day."""
    return xrp.new_contracts_deployed(_xrp(spark, base))


def xrp_escrows_closed(spark, base):
    """Successful escrow cancellations and completions per day."""
    return xrp.escrows_closed(_xrp(spark, base))


def xrp_escrow_daily_change(spark, base):
    """Escrows created, closed and their net change on each day with escrow activity."""
    return xrp.escrow_daily_change(_xrp(spark, base))


def xrp_active_contracts(spark, base):
    """Open escrows per day: running balance of created minus closed, on a gap-free calendar."""
    return xrp.active_contracts(_xrp(spark, base))


def xrp_network_usage_metrics(spark, base):
    """Writes the daily usage table, one row per calendar day with 0 on days without rows, and checks it."""
    usage, path = xrp.network_usage_metrics(_xrp(spark, base)), fresh_dir(spark, "xrp-usage")
    xrp.write_usage_table(usage, path)
    stored = spark.read.schema(usage.schema).parquet(path).select(*usage.columns)
    broken = xrp.usage_table_violations(stored).count()
    if broken:
        logging.getLogger(__name__).warning("the daily usage table breaks its declared checks in %d places", broken)
    return stored


def xrp_consensus_metrics(spark, base):
    """Daily consensus table on a calendar; the source supplies no validator or stake data."""
    return xrp.consensus_metrics(_xrp(spark, base))


def xrp_daily_quality_checks(spark, base):
    """Every violation of the declared checks on the usage table built from ``raw``."""
    return xrp.daily_quality_checks(_xrp(spark, base))


def xrp_active_addresses_approx(spark, base):
    """Approximate distinct active accounts per day, ISO week and month."""
    return xrp.active_addresses_approx(_xrp(spark, base))


def xrp_fee_burn_monthly(spark, base):
    """Fees destroyed per month and transaction type."""
    return xrp.fee_burn_monthly(_xrp(spark, base))


def xrp_fee_quantiles(spark, base):
    """Per day: approximate fee median, p90 and p99 (rank error 1/accuracy), exact max and count."""
    return xrp.fee_quantiles(_xrp(spark, base))


def xrp_account_retention(spark, base):
    """Monthly cohorts of new accounts and how many are active in each later month."""
    return xrp.account_retention(_xrp(spark, base))


def xrp_top_accounts_daily(spark, base):
    """Per day the ``k`` accounts with most transactions (ties by account), counts and fees."""
    return xrp.top_accounts_daily(_xrp(spark, base))


def xrp_late_arrivals(spark, base):
    """Rows that landed more than a day after the end of their close day, per close day."""
    return xrp.late_arrivals(_xrp(spark, base))


def xrp_transaction_type_daily(spark, base):
    """Count, successes, fees and distinct accounts per day and transaction type."""
    return xrp.transaction_type_daily(_xrp(spark, base))


# ---------------------------------------------------------------------------- repeat-hack risk

def _risk_inputs(spark, base):
    return read_table(spark, base, "defi_projects"), read_table(spark, base, "hack_incidents")


def incident_count_table(spark, base):
    """Per project: chain and number of distinct incidents (0 included)."""
    return risk.incident_count_table(*_risk_inputs(spark, base))


def incident_summary(spark, base):
    """Per cohort: incidents, projects hit at least once and repeatedly, and the repeat percentage."""
    return risk.incident_summary(*_risk_inputs(spark, base))


def hack_state_counts(spark, base):
    """Per cohort: projects never hacked, hacked once and hacked more than once."""
    return risk.hack_state_counts(*_risk_inputs(spark, base))


def hack_contingency_table(spark, base):
    """The 2x2 table ``[[n1, n2], [n0, 0]]`` per cohort, raw and with half a count added."""
    return risk.contingency_table(*_risk_inputs(spark, base))


def hack_fisher_exact(spark, base):
    """Per cohort: the two-sided Fisher exact p-value of the 2x2 table and whether it is below 0.05."""
    return risk.fisher_test(*_risk_inputs(spark, base))


def hack_odds_ratio(spark, base):
    """Per cohort: the odds ratio on raw cells (null when b * c = 0) and with half a count added."""
    return risk.odds_ratio(*_risk_inputs(spark, base))


def hack_relative_risk(spark, base):
    """Per cohort: chance a hit project is hit again, chance any project is hit, and their ratio."""
    return risk.relative_risk(*_risk_inputs(spark, base))


def hack_transition_matrix(spark, base):
    """Nine rows per cohort: the never/once/multiple transition probabilities."""
    return risk.transition_matrix(*_risk_inputs(spark, base))


def hack_state_distribution(spark, base):
    """Distribution after ``k`` steps from never hacked."""
    return risk.state_distribution(*_risk_inputs(spark, base))


def hack_transition_risk_ratio(spark, base):
    """Per cohort: whether a repeat hack is likelier than a first one (p12 > p01), and by what factor."""
    return risk.transition_risk_ratio(*_risk_inputs(spark, base))


def repeat_hack_risk_report(spark, base):
    """Writes the whole study, one row per cohort: counts, exact test, odds, risks, Markov results."""
    report, path = risk.repeat_hack_risk_report(*_risk_inputs(spark, base)), fresh_dir(spark, "repeat-hack-risk")
    risk.write_report(report, path)
    return spark.read.schema(report.schema).parquet(path)


# ---------------------------------------------------------------------------- Hedera

def _h(spark, base, name):
    return read_table(spark, base, f"hedera_{name}")


def hedera_block_ingest(spark, base):
    """Lands one row per block with flattened bounds, nanosecond bounds, partition and position."""
    return _landed(spark, hedera.block_ingest(_h(spark, base, "blocks")), "hedera-blocks")


def hedera_transaction_ingest(spark, base):
    """Lands every transaction (failed ones too) with the block whose time range holds it."""
    return _landed(spark, hedera.transaction_ingest(_h(spark, base, "txns"), _h(spark, base, "blocks")), "hedera-transactions")


def hedera_message_ingest(spark, base):
    """Lands topic messages of successful submit transactions, partitioned like the transactions."""
    txns = _h(spark, base, "txns")
    messages = hedera.message_ingest(txns, _h(spark, base, "responses"))
    places = hedera.in_blocks(txns, _h(spark, base, "blocks"), []).select("consensus_timestamp", PARTITION_COLUMN)
    return _landed(spark, messages.join(places, "consensus_timestamp", "left"), "hedera-messages").drop(PARTITION_COLUMN)


def hedera_token_snapshot_ingest(spark, base):
    """The token's full state as of every successful token transaction (one row per probe)."""
    return hedera.token_snapshot_ingest(_h(spark, base, "txns"), _h(spark, base, "token_versions"))


def hedera_contract_snapshot_ingest(spark, base):
    """The contract's state as of every successful create, update or delete of it."""
    return hedera.contract_snapshot_ingest(_h(spark, base, "txns"), _h(spark, base, "contract_versions"))


def hedera_contract_state_ingest(spark, base):
    """Every written storage slot's value as of each successful create, update, delete or call."""
    return hedera.contract_state_ingest(_h(spark, base, "txns"), _h(spark, base, "slot_writes"))


def hedera_contract_result_ingest(spark, base):
    """Execution result of each successful contract create, call or Ethereum transaction."""
    return hedera.contract_result_ingest(_h(spark, base, "txns"), _h(spark, base, "responses"))


def hedera_contract_action_ingest(spark, base):
    """Call-trace actions of successful contract transactions, one row per action."""
    return hedera.contract_action_ingest(_h(spark, base, "txns"), _h(spark, base, "responses"))


def hedera_state_proof_ingest(spark, base):
    """A state proof for every successful transaction; one response serves every key of its id."""
    return hedera.state_proof_ingest(_h(spark, base, "txns"), _h(spark, base, "responses"))


def hedera_contract_logs(spark, base):
    """One row per event log of a contract result."""
    return hedera.contract_logs(_h(spark, base, "txns"), _h(spark, base, "responses"))


def hedera_contract_state_changes(spark, base):
    """One row per storage change reported in a contract result."""
    return hedera.contract_state_changes(_h(spark, base, "txns"), _h(spark, base, "responses"))


def hedera_token_supply_daily(spark, base):
    """End-of-day total supply and state per token, from the snapshots at its transactions."""
    return hedera.token_supply_daily(_h(spark, base, "txns"), _h(spark, base, "token_versions"))


def hedera_lookup_audit(spark, base):
    """Per lookup kind: requests, usable, retried, truncated, not found and failed counts."""
    return hedera.lookup_audit(_h(spark, base, "responses"))


def hedera_transfer_legs(spark, base):
    """One row per hbar transfer leg with the parent transaction's key columns."""
    return hedera.transfer_legs(_h(spark, base, "txns"))


def hedera_token_holders(spark, base):
    """Changed holdings per token and account."""
    return hedera.token_holders(_h(spark, base, "txns"))


def hedera_token_transfer_legs(spark, base):
    """One row per token transfer leg with the parent transaction's key columns."""
    return hedera.token_transfer_legs(_h(spark, base, "txns"))


def hedera_account_daily_flow(spark, base):
    """Per account and day: hbar received, sent, net and legs of successful transactions."""
    return hedera.account_daily_flow(_h(spark, base, "txns"))


def hedera_transfer_imbalance(spark, base):
    """Transactions whose non-empty hbar transfer list does not sum to zero."""
    return hedera.transfer_imbalance(_h(spark, base, "txns"))


def hedera_daily_network_metrics(spark, base):
    """Daily usage in the shape of the XRP table: payers, transactions, fees, contract calls."""
    return hedera.daily_network_metrics(_h(spark, base, "txns"))


def hedera_node_fees_daily(spark, base):
    """Per day and submitting node: transactions, failures, fees and share of the day's load."""
    return hedera.node_fees_daily(_h(spark, base, "txns"))


def hedera_raw_invariant_checks(spark, base):
    """Broken rules per partition of landed blocks and transactions, with violation counts."""
    return hedera.raw_invariant_checks(_h(spark, base, "blocks"), _h(spark, base, "txns"))


# ---------------------------------------------------------------------------- Stellar and partitions

def _s(spark, base, name):
    return read_table(spark, base, f"stellar_{name}")


def stellar_ledger_ingest(spark, base):
    """Lands one row per ledger with exact token, UTC close time, partition and position."""
    return _landed(spark, stellar.ledger_ingest(_s(spark, base, "ledgers")), "stellar-ledgers")


def stellar_transaction_ingest(spark, base):
    """Lands transactions (failed ones too) of ledgers with any transaction, in token order."""
    return _landed(spark, stellar.transaction_ingest(_s(spark, base, "ledgers"), _s(spark, base, "pages")), "stellar-transactions")


def stellar_operation_ingest(spark, base):
    """All operations as one sparse table: fixed columns plus a map of the other fields."""
    return stellar.operation_ingest(_s(spark, base, "ledgers"), _s(spark, base, "pages"))


def stellar_effect_ingest(spark, base):
    """Effects of ledgers with operations, keyed and ordered by numeric (token, order)."""
    return stellar.effect_ingest(_s(spark, base, "ledgers"), _s(spark, base, "pages"))


def stellar_trade_ingest(spark, base):
    """Trades assigned to ledger partitions by token range, repeats dropped, in (token, order) order."""
    return stellar.trade_ingest(_s(spark, base, "ledgers"), _s(spark, base, "trades"))


def stellar_trade_volume_daily(spark, base):
    """Traded volume and traders per day and asset."""
    return stellar.trade_volume_daily(_s(spark, base, "ledgers"), _s(spark, base, "trades"))


def stellar_pair_daily_ohlc(spark, base):
    """Daily open/high/low/close price and volumes per asset pair."""
    return stellar.pair_daily_ohlc(_s(spark, base, "ledgers"), _s(spark, base, "trades"))


def stellar_token_continuity(spark, base):
    """Ledgers whose token is not exactly one step (2^32) above the previous stored ledger of the partition."""
    return stellar.token_continuity(_s(spark, base, "ledgers"))


def stellar_close_intervals(spark, base):
    """Seconds between consecutive ledger closes, per UTC day (equi join on sequence - 1)."""
    return stellar.close_intervals(_s(spark, base, "ledgers"))


def stellar_ledger_activity_audit(spark, base):
    """Ledgers whose declared transaction or operation counts differ from the landed records."""
    return stellar.ledger_activity_audit(_s(spark, base, "ledgers"), _s(spark, base, "pages"))


def stellar_daily_network_metrics(spark, base):
    """Daily usage: source accounts, transactions, successes, operations and fees on a calendar."""
    return stellar.daily_network_metrics(_s(spark, base, "ledgers"), _s(spark, base, "pages"))


def stellar_operation_type_daily(spark, base):
    """Per day and operation type: operations, successful, failed and distinct sources."""
    return stellar.operation_type_daily(_s(spark, base, "ledgers"), _s(spark, base, "pages"))


def chain_head(spark, base):
    """Latest stored height per chain, the safe end one partition behind it, and the last full range."""
    return chains.chain_head(_h(spark, base, "blocks"), _s(spark, base, "ledgers"))


def block_partitions(spark, base):
    """Every range from the origin through the safe end, with the number of heights stored in it."""
    return chains.block_partitions(_h(spark, base, "blocks"), _s(spark, base, "ledgers"))


def ledger_partition_manifest(spark, base):
    """Per stored partition: first/last height and time, row count and expected count."""
    return chains.ledger_partition_manifest(_h(spark, base, "blocks"), _s(spark, base, "ledgers"))


# ---------------------------------------------------------------------------- incremental and streaming

def xrp_incremental_refresh(spark, base):
    """Replays the raw XRP table as monthly loads into fresh state below the work folder."""
    root = fresh_dir(spark, "xrp-incremental")
    return xrp_incremental.incremental_refresh(spark, _xrp(spark, base), root, lookback_days=3, period="month")


def hedera_chain_follow(spark, base):
    """Streams the landed Hedera blocks and transactions through a fresh follower.

    Blocks of these tables span about a day each, so transactions land in daily slots
    (a live chain's hour-long partitions suit the default hourly slots).
    """
    return follow.hedera_chain_follow(spark, table_path(base, "hedera_blocks"), table_path(base, "hedera_txns"),
                                      fresh_dir(spark, "hedera-follow"), landing_seconds=86_400)


def stellar_chain_follow(spark, base):
    """Streams the landed Stellar ledgers and list pages through a fresh follower."""
    return follow.stellar_chain_follow(spark, table_path(base, "stellar_ledgers"), table_path(base, "stellar_pages"),
                                       fresh_dir(spark, "stellar-follow"))


# ---------------------------------------------------------------------------- files

def raw_csv_export(spark, base):
    """CSV copies of the landed block, transaction, ledger and trade tables in a fresh folder."""
    blocks, txns = _h(spark, base, "blocks"), _h(spark, base, "txns")
    ledgers = _s(spark, base, "ledgers")
    tables = {"hedera_blocks": hedera.block_ingest(blocks),
              "hedera_txns": hedera.transaction_ingest(txns, blocks),
              "stellar_ledgers": stellar.ledger_ingest(ledgers),
              "stellar_trades": stellar.trade_ingest(ledgers, _s(spark, base, "trades"))}
    return landing.raw_csv_export(spark, tables, fresh_dir(spark, "raw-csv"))


def chain_partition_backfill(spark, base):
    """Re-ingests every stored Hedera partition, from the first to the last, into fresh tables."""
    blocks = _h(spark, base, "blocks")
    span = blocks.agg(F.min("number").alias("lo"), F.max("number").alias("hi")).first()
    size = HEDERA_PARTITION_SIZE
    first, last = (span["lo"] // size) * size, (span["hi"] // size) * size
    return landing.chain_partition_backfill(
        spark, blocks, _h(spark, base, "txns"), _h(spark, base, "token_versions"),
        _h(spark, base, "contract_versions"), _h(spark, base, "slot_writes"), _h(spark, base, "responses"),
        fresh_dir(spark, "hedera-backfill"), first, last)


# ---------------------------------------------------------------------------- reports for refetch and repair

def hedera_broken_block_links(spark, base):
    """Blocks whose ``previous_hash`` is not the hash of the block numbered one lower."""
    return hedera.broken_block_links(_h(spark, base, "blocks"))


def hedera_missing_lookups(spark, base):
    """Every lookup key of every kind with no usable landed response: what to refetch."""
    found = requests.hedera_lookups(_h(spark, base, "txns"), _h(spark, base, "responses"))
    return found.where("not answered").select("kind", "request_key")


def hedera_lookup_requests(spark, base):
    """Every per-record lookup that the landed transactions call for, and whether it is answered."""
    return (requests.hedera_lookups(_h(spark, base, "txns"), _h(spark, base, "responses"))
            .select("kind", "path", "answered"))


def hedera_page_ingest(spark, base):
    """Block and transaction tables from landed REST answers; returns the transactions with their blocks."""
    return pages.land_hedera(spark, _h(spark, base, "pages"), fresh_dir(spark, "hedera-pages"))


def stellar_cursor_ingest(spark, base):
    """Ledger and trade tables from lists read by cursor; returns the trades with their partitions."""
    return pages.land_stellar(spark, _s(spark, base, "cursor_pages"), fresh_dir(spark, "stellar-pages"))


def stellar_read_requests(spark, base):
    """List reads that an ingest of the ledger chain still needs."""
    return requests.stellar_reads(_s(spark, base, "ledgers"))


def unfinished_page_reads(spark, base):
    """Where landed list reads of both chains broke off."""
    return pages.unfinished_reads(_h(spark, base, "pages"), _s(spark, base, "pages"))


def repeat_hack_survival(spark, base):
    """Per cohort, the chance that a hacked project has not been hacked again after some days."""
    return risk.repeat_survival(*_risk_inputs(spark, base))


def hedera_token_probes_without_version(spark, base):
    """Token transactions that precede every known version of their token."""
    return hedera.token_probes_without_version(_h(spark, base, "txns"), _h(spark, base, "token_versions"))


def hedera_contract_probes_without_version(spark, base):
    """Contract create/update/delete transactions that precede every known version of their contract."""
    return hedera.contract_probes_without_version(_h(spark, base, "txns"), _h(spark, base, "contract_versions"))


def stellar_unparsable_pages(spark, base):
    """Pages answered with 200 whose body does not parse completely (candidates for a refetch)."""
    return stellar.unparsable_pages(_s(spark, base, "pages"))


def unknown_project_incidents(spark, base):
    """Incidents whose project is in no project row (each incident once)."""
    return risk.unknown_project_incidents(*_risk_inputs(spark, base))


# ---------------------------------------------------------------------------- without corrections

def xrp_network_usage_metrics_uncorrected(spark, base):
    """The usage table without the corrections, to reconcile with figures computed that way."""
    return xrp.network_usage_metrics_uncorrected(_xrp(spark, base))


def stellar_transaction_ingest_both_counts(spark, base):
    """Transactions of ledgers that had both successful and failed ones, in token order."""
    return stellar.transaction_ingest(_s(spark, base, "ledgers"), _s(spark, base, "pages"), both_counts=True)


# ---------------------------------------------------------------------------- further daily tables

def hedera_block_time_daily(spark, base):
    """Per UTC day of block start: blocks, transactions, gas and block duration (mean, max) in seconds."""
    return hedera.block_time_daily(_h(spark, base, "blocks"))


def hedera_contract_call_daily(spark, base):
    """Per UTC day and contract: executions, distinct calling addresses, failures and gas used."""
    return hedera.contract_call_daily(_h(spark, base, "txns"), _h(spark, base, "responses"))


def stellar_account_daily_flow(spark, base):
    """Per account, UTC day and asset: amounts received and sent by successful payment operations."""
    return stellar.account_daily_flow(_s(spark, base, "ledgers"), _s(spark, base, "pages"))


def hedera_acceptance_test_load(spark, base):
    """Share of acceptance tests in the traffic of each day and transaction name."""
    return hedera.acceptance_test_load(_h(spark, base, "txns"))


def all_networks_usage_daily(spark, base):
    """Daily usage of all three networks, with the addresses active in the last 7 and 30 days."""
    return networks.usage_daily(_xrp(spark, base), _h(spark, base, "txns"), _s(spark, base, "ledgers"), _s(spark, base, "pages"))


def xrp_missing_transactions(spark, base):
    """Transactions and ledgers missing from the landed data, per day."""
    return xrp.missing_transactions(_xrp(spark, base))


def stellar_round_trip_volume(spark, base):
    """Traded volume that went back and forth between the same accounts, per day and asset."""
    return stellar.round_trip_volume(_s(spark, base, "ledgers"), _s(spark, base, "trades"))


def stellar_cursor_read_gaps(spark, base):
    """Stretches of the ledger and trade lists that no landed page covers, with where to resume and stop."""
    return pages.cursor_read_gaps(_s(spark, base, "cursor_pages"))


def stellar_account_origins(spark, base):
    """The first creator in the line of each created account, to see which accounts stem from one party."""
    return accounts.account_origins(spark, _s(spark, base, "ledgers"), _s(spark, base, "pages"))


def hack_risk_drivers(spark, base):
    """Whether an earlier hack makes the next one likelier, audit, age, chain and category being equal."""
    return risk_model.risk_drivers(spark, *_risk_inputs(spark, base))
