"""SQL statements of the Hedera jobs (DuckDB dialect, tables as views by landed name).

Independent statements of what the Spark plans return, used by the tests.  As-of matches
use DuckDB's ``ASOF JOIN``; JSON lists are read with ``from_json`` and ``unnest``.
"""


def _ns(c: str) -> str:
    """SQL for integer nanoseconds of a ``seconds.nanos`` string."""
    return (f"(CAST(split_part({c}, '.', 1) AS BIGINT) * 1000000000 + "
            f"CAST(rpad(split_part({c}, '.', 2), 9, '0') AS BIGINT))")


def _day(c: str) -> str:
    return f"CAST(to_timestamp(CAST(split_part({c}, '.', 1) AS BIGINT)) AT TIME ZONE 'UTC' AS DATE)"


_OBJECT = "(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT')"

_TXN_COLUMNS = ("consensus_timestamp, transaction_id, transaction_hash, name, result, entity_id, node, "
                "charged_tx_fee, max_fee, memo_base64, nonce, valid_duration_seconds, valid_start_timestamp, "
                "scheduled, parent_consensus_timestamp, transfers, token_transfers")

BLOCK_INGEST_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM hedera_blocks)
SELECT number, count, gas_used, size, hapi_version, hash, previous_hash, logs_bloom, name,
       timestamp_from, timestamp_to, {_ns('timestamp_from')} AS from_ns, {_ns('timestamp_to')} AS to_ns,
       (number // 3600) * 3600 AS partition_start,
       ROW_NUMBER() OVER (PARTITION BY (number // 3600) * 3600 ORDER BY number) - 1 AS position
FROM b"""

TRANSACTION_INGEST_SQL = f"""
WITH b AS (SELECT DISTINCT number, {_ns('timestamp_from')} AS f, {_ns('timestamp_to')} AS t,
                  (number // 3600) * 3600 AS ps FROM hedera_blocks),
     x AS (SELECT *, {_ns('consensus_timestamp')} AS cns FROM (SELECT DISTINCT * FROM hedera_txns))
SELECT {_TXN_COLUMNS}, cns AS consensus_ns, b.number AS block_number, ps AS partition_start,
       ROW_NUMBER() OVER (PARTITION BY ps ORDER BY cns) - 1 AS position
FROM x JOIN b ON x.cns BETWEEN b.f AND b.t"""

TOKEN_SNAPSHOT_INGEST_SQL = f"""
WITH p AS (SELECT DISTINCT entity_id AS token_id, consensus_timestamp FROM hedera_txns
           WHERE result = 'SUCCESS' AND entity_id IS NOT NULL AND name IN
             ('TOKENBURN', 'TOKENCREATION', 'TOKENDELETION', 'TOKENFEESCHEDULEUPDATE', 'TOKENMINT',
              'TOKENPAUSE', 'TOKENUNPAUSE', 'TOKENUPDATE', 'TOKENWIPE')),
     pn AS (SELECT *, {_ns('consensus_timestamp')} AS pns FROM p),
     v AS (SELECT *, {_ns('modified_timestamp')} AS vns FROM (SELECT DISTINCT * FROM hedera_token_versions))
SELECT pn.token_id, pn.consensus_timestamp, v.modified_timestamp, v.created_timestamp, v.name, v.symbol, v.type,
       v.decimals, v.total_supply, v.max_supply, v.supply_type, v.treasury_account_id, v.pause_status,
       v.deleted, v.memo, v.admin_key, v.supply_key, v.custom_fees
FROM pn ASOF JOIN v ON pn.token_id = v.token_id AND pn.pns >= v.vns"""

CONTRACT_SNAPSHOT_INGEST_SQL = f"""
WITH p AS (SELECT DISTINCT entity_id AS contract_id, consensus_timestamp FROM hedera_txns
           WHERE result = 'SUCCESS' AND entity_id IS NOT NULL AND name IN
             ('CONTRACTCREATEINSTANCE', 'CONTRACTUPDATEINSTANCE', 'CONTRACTDELETEINSTANCE')),
     pn AS (SELECT *, {_ns('consensus_timestamp')} AS pns FROM p),
     v AS (SELECT *, {_ns('timestamp_from')} AS vns FROM (SELECT DISTINCT * FROM hedera_contract_versions))
SELECT pn.contract_id, pn.consensus_timestamp, v.timestamp_from AS valid_from, v.created_timestamp,
       v.evm_address, v.file_id, v.memo, v.deleted, v.auto_renew_period, v.admin_key, v.bytecode,
       v.runtime_bytecode
FROM pn ASOF JOIN v ON pn.contract_id = v.contract_id AND pn.pns >= v.vns"""

CONTRACT_STATE_INGEST_SQL = f"""
WITH p AS (SELECT DISTINCT entity_id AS contract_id, consensus_timestamp FROM hedera_txns
           WHERE result = 'SUCCESS' AND entity_id IS NOT NULL AND name IN
             ('CONTRACTCREATEINSTANCE', 'CONTRACTUPDATEINSTANCE', 'CONTRACTDELETEINSTANCE', 'CONTRACTCALL')),
     pn AS (SELECT *, {_ns('consensus_timestamp')} AS pns FROM p),
     w AS (SELECT *, {_ns('timestamp')} AS wns FROM (SELECT DISTINCT * FROM hedera_slot_writes)),
     m AS (SELECT pn.contract_id, pn.consensus_timestamp, w.slot, w.value, w.address, w.timestamp,
                  ROW_NUMBER() OVER (PARTITION BY pn.contract_id, pn.consensus_timestamp, w.slot
                                     ORDER BY w.wns DESC) AS r
           FROM pn JOIN w ON pn.contract_id = w.contract_id AND w.wns <= pn.pns)
SELECT contract_id, consensus_timestamp, slot, value, address, timestamp FROM m WHERE r = 1"""

TOKEN_SUPPLY_DAILY_SQL = f"""
WITH s AS ({TOKEN_SNAPSHOT_INGEST_SQL}),
     d AS (SELECT *, {_day('consensus_timestamp')} AS date,
                  ROW_NUMBER() OVER (PARTITION BY token_id, {_day('consensus_timestamp')}
                                     ORDER BY {_ns('consensus_timestamp')} DESC) AS r,
                  COUNT(*) OVER (PARTITION BY token_id, {_day('consensus_timestamp')}) AS n FROM s)
SELECT token_id, date, TRY_CAST(total_supply AS DECIMAL(38,0)) AS total_supply, pause_status, deleted,
       n AS transactions
FROM d WHERE r = 1"""


def _best(kind: str) -> str:
    return f"""(SELECT request_key, body FROM (
       SELECT request_key, body, ROW_NUMBER() OVER (PARTITION BY request_key
                                                    ORDER BY fetched_at DESC, attempt DESC) AS r
       FROM hedera_responses WHERE kind = '{kind}' AND http_status = 200 AND {_OBJECT}) WHERE r = 1)"""


MESSAGE_INGEST_SQL = f"""
WITH k AS (SELECT DISTINCT consensus_timestamp FROM hedera_txns
           WHERE result = 'SUCCESS' AND name = 'CONSENSUSSUBMITMESSAGE')
SELECT k.consensus_timestamp, {_ns('k.consensus_timestamp')} AS consensus_ns,
       body->>'topic_id' AS topic_id, CAST(body->>'sequence_number' AS BIGINT) AS sequence_number,
       body->>'message' AS message, body->>'payer_account_id' AS payer_account_id,
       body->>'running_hash' AS running_hash, CAST(body->>'running_hash_version' AS BIGINT) AS running_hash_version,
       CAST(body->'chunk_info'->>'number' AS INTEGER) AS chunk_number,
       CAST(body->'chunk_info'->>'total' AS INTEGER) AS chunk_total
FROM k JOIN {_best('message')} r ON r.request_key = k.consensus_timestamp"""

_RESULTS = f"""
WITH k AS (SELECT DISTINCT entity_id AS contract_id, consensus_timestamp AS timestamp FROM hedera_txns
           WHERE result = 'SUCCESS' AND entity_id IS NOT NULL
             AND name IN ('CONTRACTCREATEINSTANCE', 'CONTRACTCALL', 'ETHEREUMTRANSACTION')),
     j AS (SELECT k.contract_id, k.timestamp, r.body FROM k
           JOIN {_best('contract_result')} r ON r.request_key = k.contract_id || '@' || k.timestamp)"""

CONTRACT_RESULT_INGEST_SQL = f"""{_RESULTS}
SELECT contract_id, timestamp, body->>'address' AS address, CAST(body->>'amount' AS BIGINT) AS amount,
       body->>'call_result' AS call_result, body->>'error_message' AS error_message, body->>'from' AS "from",
       body->>'function_parameters' AS function_parameters, CAST(body->>'gas_limit' AS BIGINT) AS gas_limit,
       CAST(body->>'gas_used' AS BIGINT) AS gas_used, body->>'result' AS result, body->>'status' AS status,
       body->>'to' AS "to",
       from_json(body->'logs', '[{{"address":"VARCHAR","contract_id":"VARCHAR","data":"VARCHAR","index":"BIGINT","topics":["VARCHAR"]}}]') AS logs,
       from_json(body->'state_changes', '[{{"address":"VARCHAR","contract_id":"VARCHAR","slot":"VARCHAR","value_read":"VARCHAR","value_written":"VARCHAR"}}]') AS state_changes
FROM j"""

CONTRACT_LOGS_SQL = f"""{_RESULTS},
l AS (SELECT contract_id, timestamp,
             UNNEST(from_json(body->'logs', '[{{"address":"VARCHAR","contract_id":"VARCHAR","data":"VARCHAR","index":"BIGINT","topics":["VARCHAR"]}}]')) AS e
      FROM j)
SELECT contract_id, timestamp, e.index AS log_index, e.address AS log_address, e.contract_id AS log_contract_id,
       e.data AS data, e.topics AS topics, e.topics[1] AS topic0
FROM l"""

CONTRACT_STATE_CHANGES_SQL = f"""{_RESULTS},
a AS (SELECT contract_id, timestamp,
             from_json(body->'state_changes', '[{{"address":"VARCHAR","contract_id":"VARCHAR","slot":"VARCHAR","value_read":"VARCHAR","value_written":"VARCHAR"}}]') AS arr
      FROM j),
l AS (SELECT contract_id, timestamp, UNNEST(arr) AS e, generate_subscripts(arr, 1) - 1 AS i FROM a)
SELECT contract_id, timestamp, CAST(i AS INTEGER) AS change_index, e.address AS address,
       e.contract_id AS changed_contract_id, e.slot AS slot, e.value_read AS value_read,
       e.value_written AS value_written
FROM l"""

CONTRACT_ACTION_INGEST_SQL = f"""
WITH k AS (SELECT DISTINCT transaction_id FROM hedera_txns
           WHERE result = 'SUCCESS' AND entity_id IS NOT NULL
             AND name IN ('CONTRACTCREATEINSTANCE', 'CONTRACTCALL', 'ETHEREUMTRANSACTION')),
     l AS (SELECT k.transaction_id,
                  UNNEST(from_json(r.body->'actions', '[{{"call_depth":"BIGINT","call_operation_type":"VARCHAR","call_type":"VARCHAR","caller":"VARCHAR","caller_type":"VARCHAR","gas":"BIGINT","gas_used":"BIGINT","index":"BIGINT","input":"VARCHAR","recipient":"VARCHAR","recipient_type":"VARCHAR","result_data":"VARCHAR","result_data_type":"VARCHAR","timestamp":"VARCHAR","value":"BIGINT"}}]')) AS e
           FROM k JOIN {_best('contract_actions')} r ON r.request_key = k.transaction_id)
SELECT transaction_id, e.timestamp AS timestamp, e.index AS index, e.call_depth AS call_depth,
       e.call_operation_type AS call_operation_type, e.call_type AS call_type, e.caller AS caller,
       e.caller_type AS caller_type, e.gas AS gas, e.gas_used AS gas_used, e.input AS input,
       e.recipient AS recipient, e.recipient_type AS recipient_type, e.result_data AS result_data,
       e.result_data_type AS result_data_type, e.value AS value
FROM l"""

STATE_PROOF_INGEST_SQL = f"""
WITH k AS (SELECT DISTINCT transaction_id, consensus_timestamp FROM hedera_txns WHERE result = 'SUCCESS')
SELECT k.transaction_id, k.consensus_timestamp, CAST(r.body->>'version' AS BIGINT) AS version,
       r.body->>'record_file' AS record_file,
       CAST(json_transform(r.body->'signature_files', '"MAP(VARCHAR, VARCHAR)"') AS MAP(VARCHAR, VARCHAR))
         AS signature_files
FROM k JOIN {_best('state_proof')} r ON r.request_key = k.transaction_id"""

LOOKUP_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM hedera_responses),
     q AS (SELECT kind, request_key,
                  BOOL_OR(http_status = 200 AND COALESCE(json_valid(body), false)) AS usable,
                  COUNT(DISTINCT attempt) AS attempts,
                  BOOL_OR(http_status = 200 AND body IS NOT NULL AND NOT json_valid(body)) AS truncated,
                  BOOL_OR(http_status = 404) AS seen_404
           FROM r GROUP BY kind, request_key)
SELECT kind, COUNT(*) AS requests, COUNT(*) FILTER (WHERE usable) AS usable,
       COUNT(*) FILTER (WHERE attempts > 1) AS retried, COUNT(*) FILTER (WHERE truncated) AS truncated,
       COUNT(*) FILTER (WHERE NOT usable AND seen_404) AS not_found,
       COUNT(*) FILTER (WHERE NOT usable AND NOT seen_404) AS failed
FROM q GROUP BY kind"""

_LEGS = """(SELECT consensus_timestamp, transaction_id, name, result, UNNEST(arr) AS e,
                   generate_subscripts(arr, 1) - 1 AS i
            FROM (SELECT *, from_json(transfers, '[{"account":"VARCHAR","amount":"BIGINT","is_approval":"BOOLEAN"}]') AS arr
                  FROM (SELECT DISTINCT * FROM hedera_txns)))"""

TRANSFER_LEGS_SQL = f"""
SELECT consensus_timestamp, transaction_id, name, result, CAST(i AS INTEGER) AS leg_index,
       e.account AS account, e.amount AS amount, e.is_approval AS is_approval
FROM {_LEGS}"""

TOKEN_TRANSFER_LEGS_SQL = """
WITH a AS (SELECT *, from_json(token_transfers, '[{"token_id":"VARCHAR","account":"VARCHAR","amount":"BIGINT","is_approval":"BOOLEAN"}]') AS arr
           FROM (SELECT DISTINCT * FROM hedera_txns)),
     l AS (SELECT consensus_timestamp, transaction_id, name, result, UNNEST(arr) AS e,
                  generate_subscripts(arr, 1) - 1 AS i FROM a)
SELECT consensus_timestamp, transaction_id, name, result, CAST(i AS INTEGER) AS leg_index,
       e.token_id AS token_id, e.account AS account, e.amount AS amount, e.is_approval AS is_approval
FROM l"""

ACCOUNT_DAILY_FLOW_SQL = f"""
WITH l AS (SELECT consensus_timestamp, e.account AS account, e.amount AS amount FROM {_LEGS}
           WHERE result = 'SUCCESS')
SELECT account, {_day('consensus_timestamp')} AS date,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS received,
       CAST(COALESCE(-SUM(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS sent,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS BIGINT)
         - CAST(COALESCE(-SUM(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS net,
       COUNT(*) AS legs
FROM l GROUP BY account, date"""

TRANSFER_IMBALANCE_SQL = """
WITH a AS (SELECT *, from_json(transfers, '[{"account":"VARCHAR","amount":"BIGINT","is_approval":"BOOLEAN"}]') AS arr
           FROM (SELECT DISTINCT * FROM hedera_txns)),
     s AS (SELECT consensus_timestamp, transaction_id, name, result, CAST(len(arr) AS INTEGER) AS legs,
                  CAST(list_sum(list_transform(arr, lambda x: COALESCE(x.amount, 0))) AS BIGINT) AS imbalance
           FROM a WHERE len(arr) > 0)
SELECT * FROM s WHERE imbalance <> 0"""

DAILY_NETWORK_METRICS_SQL = f"""
WITH t AS (SELECT {_day('consensus_timestamp')} AS date, split_part(transaction_id, '-', 1) AS payer, result,
                  name, charged_tx_fee FROM (SELECT DISTINCT * FROM hedera_txns)),
     d AS (SELECT date, COUNT(DISTINCT payer) AS a, COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE result = 'SUCCESS') AS s,
                  SUM(charged_tx_fee) AS f,
                  COUNT(*) FILTER (WHERE result = 'SUCCESS' AND name IN ('CONTRACTCALL', 'ETHEREUMTRANSACTION')) AS c,
                  COUNT(DISTINCT payer) FILTER (WHERE result = 'SUCCESS'
                                               AND name IN ('CONTRACTCALL', 'ETHEREUMTRANSACTION')) AS u,
                  COUNT(*) FILTER (WHERE result = 'SUCCESS' AND name = 'CONTRACTCREATEINSTANCE') AS k
           FROM t GROUP BY date),
     f AS (SELECT payer, MIN(date) AS date FROM t WHERE payer IS NOT NULL GROUP BY payer),
     nw AS (SELECT date, COUNT(*) AS n FROM f GROUP BY date),
     sp AS (SELECT CAST(ts AS DATE) AS date FROM generate_series((SELECT MIN(date) FROM d)::TIMESTAMP,
                                                                 (SELECT MAX(date) FROM d)::TIMESTAMP,
                                                                 INTERVAL 1 DAY) AS g(ts))
SELECT sp.date, 'HEDERA' AS network, 'hedera' AS slug, COALESCE(d.a, 0) AS active_addresses,
       COALESCE(nw.n, 0) AS new_addresses, COALESCE(d.a, 0) - COALESCE(nw.n, 0) AS returning_addresses,
       COALESCE(d.n, 0) AS total_transactions, COALESCE(d.s, 0) AS successful_transactions,
       COALESCE(d.n, 0) - COALESCE(d.s, 0) AS unsuccessful_transactions,
       CAST(COALESCE(d.f, 0) / 100000000.0 AS DECIMAL(38,8)) AS transaction_fees, 'HBAR' AS transaction_fee_token,
       COALESCE(d.c, 0) AS total_contract_calls, COALESCE(d.u, 0) AS unique_contract_callers,
       COALESCE(d.k, 0) AS new_contracts_deployed
FROM sp LEFT JOIN d USING (date) LEFT JOIN nw USING (date)"""

NODE_FEES_DAILY_SQL = f"""
WITH t AS (SELECT {_day('consensus_timestamp')} AS date, node, result, charged_tx_fee
           FROM (SELECT DISTINCT * FROM hedera_txns)),
     g AS (SELECT date, node, COUNT(*) AS transactions,
                  COUNT(*) FILTER (WHERE result IS DISTINCT FROM 'SUCCESS') AS failed,
                  CAST(COALESCE(SUM(charged_tx_fee), 0) AS BIGINT) AS charged_fees FROM t GROUP BY date, node)
SELECT *, transactions / SUM(transactions) OVER (PARTITION BY date) AS share FROM g"""

BLOCK_TIME_DAILY_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM hedera_blocks)
SELECT {_day('timestamp_from')} AS date, COUNT(*) AS blocks, CAST(COALESCE(SUM(count), 0) AS BIGINT) AS transactions,
       CAST(COALESCE(SUM(gas_used), 0) AS BIGINT) AS gas_used,
       AVG(({_ns('timestamp_to')} - {_ns('timestamp_from')} + 1) / 1e9) AS mean_seconds,
       MAX(({_ns('timestamp_to')} - {_ns('timestamp_from')} + 1) / 1e9) AS max_seconds
FROM b GROUP BY 1"""

CONTRACT_CALL_DAILY_SQL = f"""{_RESULTS}
SELECT {_day('timestamp')} AS date, contract_id, COUNT(*) AS executions, COUNT(DISTINCT body->>'from') AS callers,
       COUNT(*) FILTER (WHERE (body->>'result') IS DISTINCT FROM 'SUCCESS') AS failed,
       CAST(COALESCE(SUM(CAST(body->>'gas_used' AS BIGINT)), 0) AS BIGINT) AS gas_used
FROM j GROUP BY 1, 2"""

MISSING_LOOKUPS_SQL = f"""
WITH ok AS (SELECT DISTINCT kind, request_key FROM hedera_responses WHERE http_status = 200 AND {_OBJECT}),
calls AS (SELECT * FROM hedera_txns WHERE result = 'SUCCESS' AND entity_id IS NOT NULL
          AND name IN ('CONTRACTCREATEINSTANCE', 'CONTRACTCALL', 'ETHEREUMTRANSACTION')),
k AS (SELECT DISTINCT 'message' AS kind, consensus_timestamp AS request_key FROM hedera_txns
      WHERE result = 'SUCCESS' AND name = 'CONSENSUSSUBMITMESSAGE'
      UNION SELECT DISTINCT 'contract_result', entity_id || '@' || consensus_timestamp FROM calls
      UNION SELECT DISTINCT 'contract_actions', transaction_id FROM calls
      UNION SELECT DISTINCT 'state_proof', transaction_id FROM hedera_txns WHERE result = 'SUCCESS')
SELECT kind, request_key FROM k WHERE NOT EXISTS (
  SELECT 1 FROM ok WHERE ok.kind = k.kind AND ok.request_key = k.request_key)"""
