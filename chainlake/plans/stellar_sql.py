"""SQL statements of the Stellar and chain-partition jobs (DuckDB dialect)."""

_OBJECT = "(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT')"


def _part(c: str) -> str:
    return f"(2 + (({c} - 2) // 720) * 720)"


def _day(c: str) -> str:
    return f"CAST(CAST({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)"


def _records(kind: str, record: str) -> str:
    return f"""(SELECT UNNEST(from_json(body, '{{"_embedded":{{"records":[{record}]}}}}')._embedded.records) AS r
              FROM stellar_pages WHERE kind = '{kind}' AND http_status = 200 AND {_OBJECT})"""


_TX = ('{"id":"VARCHAR","paging_token":"VARCHAR","successful":"BOOLEAN","hash":"VARCHAR","ledger":"BIGINT",'
       '"created_at":"VARCHAR","source_account":"VARCHAR","source_account_sequence":"VARCHAR",'
       '"fee_account":"VARCHAR","fee_charged":"VARCHAR","max_fee":"VARCHAR","operation_count":"BIGINT",'
       '"envelope_xdr":"VARCHAR","result_xdr":"VARCHAR","memo_type":"VARCHAR","memo":"VARCHAR",'
       '"signatures":["VARCHAR"]}')
_TX_COLS = ("id, paging_token, successful, hash, ledger, created_at, source_account, source_account_sequence, "
            "fee_account, fee_charged, max_fee, operation_count, envelope_xdr, result_xdr, memo_type, memo, signatures")
_EFF = ('{"id":"VARCHAR","paging_token":"VARCHAR","account":"VARCHAR","type":"VARCHAR","type_i":"BIGINT",'
        '"created_at":"VARCHAR","amount":"VARCHAR","asset_type":"VARCHAR"}')

LEDGER_INGEST_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM stellar_ledgers)
SELECT *, CAST(paging_token AS BIGINT) AS token, CAST(closed_at AS TIMESTAMPTZ) AS closed_at_ts,
       {_part('sequence')} AS partition_start,
       ROW_NUMBER() OVER (PARTITION BY {_part('sequence')} ORDER BY sequence) - 1 AS position
FROM l"""

_TX_RECORDS = f"""
tr AS (SELECT DISTINCT ON (r.id) r.* FROM {_records('transactions', _TX)}),
ta AS (SELECT DISTINCT sequence FROM stellar_ledgers
       WHERE COALESCE(successful_transaction_count, 0) <> 0 OR COALESCE(failed_transaction_count, 0) <> 0),
tx AS (SELECT {_TX_COLS}, CAST(paging_token AS BIGINT) AS token, {_part('ledger')} AS partition_start
       FROM tr WHERE ledger IN (SELECT sequence FROM ta))"""

TRANSACTION_INGEST_SQL = f"""WITH {_TX_RECORDS}
SELECT *, ROW_NUMBER() OVER (PARTITION BY partition_start ORDER BY token) - 1 AS position FROM tx"""

_OP_FIXED = "['id', 'type', 'type_i', 'transaction_successful', 'source_account', 'created_at', 'transaction_hash']"
_OPS = f"""
oj AS (SELECT UNNEST(from_json(body, '{{"_embedded":{{"records":["JSON"]}}}}')._embedded.records) AS r
       FROM stellar_pages WHERE kind = 'operations' AND http_status = 200 AND {_OBJECT}),
o1 AS (SELECT DISTINCT ON (r->>'id') r->>'id' AS id, CAST(r->>'paging_token' AS BIGINT) AS token,
              r->>'type' AS type, CAST(r->>'type_i' AS BIGINT) AS type_i,
              CAST(r->>'transaction_successful' AS BOOLEAN) AS transaction_successful,
              r->>'source_account' AS source_account, r->>'created_at' AS created_at,
              r->>'transaction_hash' AS transaction_hash,
              map_from_entries(list_transform(list_filter(json_keys(r), lambda k: NOT list_contains({_OP_FIXED}, k)),
                                              lambda k: struct_pack(k := k, v := r->>k))) AS details
       FROM oj),
o2 AS (SELECT *, token >> 32 AS ledger FROM o1)"""

_OP_ACTIVE = """oa AS (SELECT DISTINCT sequence FROM stellar_ledgers
       WHERE COALESCE(operation_count, 0) <> 0 OR COALESCE(tx_set_operation_count, 0) <> 0)"""

OPERATION_INGEST_SQL = f"""WITH {_OPS}, {_OP_ACTIVE},
o3 AS (SELECT *, {_part('ledger')} AS partition_start FROM o2 WHERE ledger IN (SELECT sequence FROM oa))
SELECT id, token, ledger, type, type_i, transaction_successful, source_account, created_at, transaction_hash,
       details, partition_start, ROW_NUMBER() OVER (PARTITION BY partition_start ORDER BY token) - 1 AS position
FROM o3"""

EFFECT_INGEST_SQL = f"""WITH {_OP_ACTIVE},
er AS (SELECT DISTINCT ON (r.id) r.* FROM {_records('effects', _EFF)}),
e1 AS (SELECT *, CAST(split_part(paging_token, '-', 1) AS BIGINT) AS token,
              CAST(split_part(paging_token, '-', 2) AS INTEGER) AS "order" FROM er),
e2 AS (SELECT *, token >> 32 AS ledger FROM e1),
e3 AS (SELECT *, {_part('ledger')} AS partition_start FROM e2 WHERE ledger IN (SELECT sequence FROM oa))
SELECT id, paging_token, token, "order", ledger, account, type, type_i, created_at, amount, asset_type,
       partition_start,
       ROW_NUMBER() OVER (PARTITION BY partition_start ORDER BY token, "order") - 1 AS position
FROM e3"""

_TRADES = f"""
b AS (SELECT {_part('sequence')} AS ps, MIN(sequence) << 32 AS lo, (MAX(sequence) << 32) + 4294967295 AS hi
      FROM (SELECT DISTINCT sequence FROM stellar_ledgers) GROUP BY 1),
t AS (SELECT *, CAST(split_part(paging_token, '-', 1) AS BIGINT) AS token,
             CAST(split_part(paging_token, '-', 2) AS INTEGER) AS "order"
      FROM (SELECT DISTINCT * FROM stellar_trades)),
tb AS (SELECT t.*, t.token >> 32 AS ledger, b.ps AS partition_start FROM t JOIN b ON t.token BETWEEN b.lo AND b.hi)"""

TRADE_INGEST_SQL = f"""WITH {_TRADES}
SELECT id, paging_token, ledger_close_time, trade_type, base_offer_id, base_account, base_amount, base_asset_type,
       base_asset_code, base_asset_issuer, base_liquidity_pool_id, liquidity_pool_fee_bp, counter_offer_id,
       counter_account, counter_amount, counter_asset_type, counter_asset_code, counter_asset_issuer,
       base_is_seller, price_n, price_d, token, "order", ledger, partition_start,
       ROW_NUMBER() OVER (PARTITION BY partition_start ORDER BY token, "order") - 1 AS position
FROM tb"""

PAIR_DAILY_OHLC_SQL = f"""WITH {_TRADES},
p AS (SELECT {_day('ledger_close_time')} AS date,
             CASE WHEN base_asset_type = 'native' THEN 'native' ELSE base_asset_code || ':' || base_asset_issuer END
               AS base_asset,
             CASE WHEN counter_asset_type = 'native' THEN 'native'
                  ELSE counter_asset_code || ':' || counter_asset_issuer END AS counter_asset,
             CAST(price_n AS DOUBLE) / price_d AS price, token, "order",
             TRY_CAST(base_amount AS DECIMAL(38,7)) AS ba, TRY_CAST(counter_amount AS DECIMAL(38,7)) AS ca
      FROM tb)
SELECT date, base_asset, counter_asset, COUNT(*) AS trades, arg_min(price, (token, "order")) AS open,
       MAX(price) AS high, MIN(price) AS low, arg_max(price, (token, "order")) AS close,
       CAST(SUM(ba) AS DECIMAL(38,7)) AS base_volume, CAST(SUM(ca) AS DECIMAL(38,7)) AS counter_volume
FROM p GROUP BY date, base_asset, counter_asset"""

TOKEN_CONTINUITY_SQL = f"""
WITH l AS (SELECT DISTINCT sequence, CAST(paging_token AS BIGINT) AS token, {_part('sequence')} AS ps
           FROM stellar_ledgers),
     w AS (SELECT ps, sequence, LAG(sequence) OVER (PARTITION BY ps ORDER BY sequence) AS prev_sequence,
                  token - LAG(token) OVER (PARTITION BY ps ORDER BY sequence) AS token_step FROM l)
SELECT ps AS partition_start, sequence, prev_sequence, token_step FROM w
WHERE prev_sequence IS NOT NULL AND token_step IS DISTINCT FROM 4294967296"""

CLOSE_INTERVALS_SQL = f"""
WITH l AS (SELECT DISTINCT sequence, CAST(closed_at AS TIMESTAMPTZ) AS ts FROM stellar_ledgers),
     j AS (SELECT {_day('a.ts')} AS date, (epoch_us(a.ts) - epoch_us(b.ts)) / 1e6 AS s
           FROM l a JOIN l b ON b.sequence = a.sequence - 1)
SELECT date, COUNT(*) AS intervals, AVG(s) AS mean_seconds, MAX(s) AS max_seconds FROM j GROUP BY date"""

LEDGER_ACTIVITY_AUDIT_SQL = f"""WITH {_OPS},
tr AS (SELECT DISTINCT ON (r.id) r.* FROM {_records('transactions', _TX)}),
tc AS (SELECT ledger, COUNT(*) FILTER (WHERE successful) AS s, COUNT(*) FILTER (WHERE NOT successful) AS f
       FROM tr GROUP BY ledger),
oc AS (SELECT ledger, COUNT(*) FILTER (WHERE transaction_successful) AS o FROM o2 GROUP BY ledger),
l AS (SELECT DISTINCT sequence, successful_transaction_count AS ds, failed_transaction_count AS df,
             operation_count AS dop FROM stellar_ledgers),
j AS (SELECT l.sequence, ds, COALESCE(tc.s, 0) AS ls, df, COALESCE(tc.f, 0) AS lf, dop, COALESCE(oc.o, 0) AS lo
      FROM l LEFT JOIN tc ON tc.ledger = l.sequence LEFT JOIN oc ON oc.ledger = l.sequence)
SELECT sequence, ds AS declared_successful, ls AS landed_successful, df AS declared_failed, lf AS landed_failed,
       dop AS declared_operations, lo AS landed_operations
FROM j
WHERE (CASE WHEN ds IS NULL THEN ls <> 0 ELSE ds <> ls END)
   OR (CASE WHEN df IS NULL THEN lf <> 0 ELSE df <> lf END)
   OR (CASE WHEN dop IS NULL THEN lo <> 0 ELSE dop <> lo END)"""

DAILY_NETWORK_METRICS_SQL = f"""WITH {_TX_RECORDS},
t AS (SELECT {_day('created_at')} AS date, source_account, successful, operation_count,
             TRY_CAST(fee_charged AS BIGINT) AS fee FROM tx),
d AS (SELECT date, COUNT(DISTINCT source_account) AS a, COUNT(*) AS n, COUNT(*) FILTER (WHERE successful) AS s,
             SUM(operation_count) AS o, SUM(fee) AS f FROM t GROUP BY date),
fs AS (SELECT source_account, MIN(date) AS date FROM t WHERE source_account IS NOT NULL GROUP BY 1),
nw AS (SELECT date, COUNT(*) AS n FROM fs GROUP BY date),
sp AS (SELECT CAST(ts AS DATE) AS date FROM generate_series((SELECT MIN(date) FROM d)::TIMESTAMP,
                                                            (SELECT MAX(date) FROM d)::TIMESTAMP,
                                                            INTERVAL 1 DAY) AS g(ts))
SELECT sp.date, 'STELLAR' AS network, 'stellar' AS slug, COALESCE(d.a, 0) AS active_addresses,
       COALESCE(nw.n, 0) AS new_addresses, COALESCE(d.a, 0) - COALESCE(nw.n, 0) AS returning_addresses,
       COALESCE(d.n, 0) AS total_transactions, COALESCE(d.s, 0) AS successful_transactions,
       COALESCE(d.n, 0) - COALESCE(d.s, 0) AS unsuccessful_transactions, COALESCE(d.o, 0) AS operations,
       CAST(COALESCE(d.f, 0) / 10000000.0 AS DECIMAL(38,7)) AS transaction_fees, 'XLM' AS transaction_fee_token
FROM sp LEFT JOIN d USING (date) LEFT JOIN nw USING (date)"""

OPERATION_TYPE_DAILY_SQL = f"""WITH {_OPS}, {_OP_ACTIVE},
o3 AS (SELECT * FROM o2 WHERE ledger IN (SELECT sequence FROM oa))
SELECT {_day('created_at')} AS date, type, COUNT(*) AS operations,
       COUNT(*) FILTER (WHERE transaction_successful) AS successful,
       COUNT(*) - COUNT(*) FILTER (WHERE transaction_successful) AS failed,
       COUNT(DISTINCT source_account) AS sources
FROM o3 GROUP BY 1, 2"""

CHAIN_HEAD_SQL = """
WITH h AS (SELECT 'hedera' AS chain, MAX(number) AS head, 3600 AS size, 0 AS origin FROM hedera_blocks
           UNION ALL
           SELECT 'stellar', MAX(sequence), 720, 2 FROM stellar_ledgers),
     s AS (SELECT *, head - size AS safe_end, floor((head - size - origin + 1) / size) - 1 AS k FROM h)
SELECT chain, head, CAST(size AS BIGINT) AS partition_size, safe_end,
       CAST(CASE WHEN k >= 0 THEN origin + k * size END AS BIGINT) AS last_complete_start
FROM s"""

BLOCK_PARTITIONS_SQL = """
WITH h AS (SELECT 'hedera' AS chain, MAX(number) AS head, 3600 AS size, 0 AS origin FROM hedera_blocks
           UNION ALL
           SELECT 'stellar', MAX(sequence), 720, 2 FROM stellar_ledgers),
     r AS (SELECT chain, size, origin, UNNEST(range(origin, head - size - size + 2, size)) AS ps FROM h),
     st AS (SELECT 'hedera' AS chain, (number // 3600) * 3600 AS ps, COUNT(DISTINCT number) AS n
            FROM hedera_blocks GROUP BY 2
            UNION ALL
            SELECT 'stellar', 2 + ((sequence - 2) // 720) * 720, COUNT(DISTINCT sequence)
            FROM stellar_ledgers GROUP BY 2)
SELECT r.chain, r.ps AS partition_start, r.ps + r.size - 1 AS partition_end, COALESCE(st.n, 0) AS stored
FROM r LEFT JOIN st ON st.chain = r.chain AND st.ps = r.ps"""

LEDGER_PARTITION_MANIFEST_SQL = """
WITH b AS (SELECT DISTINCT ON (number) * FROM hedera_blocks WHERE number IS NOT NULL),
     l AS (SELECT DISTINCT ON (sequence) * FROM stellar_ledgers WHERE sequence IS NOT NULL)
SELECT 'hedera' AS chain, (number // 3600) * 3600 AS partition_start, MIN(number) AS first_height,
       MAX(number) AS last_height, COUNT(*) AS row_count, CAST(3600 AS BIGINT) AS expected_count,
       arg_min(timestamp_from, number) AS first_time, arg_max(timestamp_to, number) AS last_time
FROM b GROUP BY 2
UNION ALL
SELECT 'stellar', 2 + ((sequence - 2) // 720) * 720, MIN(sequence), MAX(sequence), COUNT(*), 720,
       arg_min(closed_at, sequence), arg_max(closed_at, sequence)
FROM l GROUP BY 2"""

ACCOUNT_DAILY_FLOW_SQL = f"""WITH {_OPS}, {_OP_ACTIVE},
p AS (SELECT * FROM o2 WHERE ledger IN (SELECT sequence FROM oa) AND type = 'payment' AND transaction_successful),
l AS (SELECT {_day('created_at')} AS date,
             CASE WHEN details['asset_type'] = 'native' THEN 'native'
                  ELSE details['asset_code'] || ':' || details['asset_issuer'] END AS asset,
             details['from'] AS account, -TRY_CAST(details['amount'] AS DECIMAL(38,7)) AS amount FROM p
      UNION ALL
      SELECT {_day('created_at')},
             CASE WHEN details['asset_type'] = 'native' THEN 'native'
                  ELSE details['asset_code'] || ':' || details['asset_issuer'] END,
             details['to'], TRY_CAST(details['amount'] AS DECIMAL(38,7)) FROM p)
SELECT account, date, asset,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,7)) AS received,
       CAST(COALESCE(-SUM(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,7)) AS sent,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) - COALESCE(-SUM(amount) FILTER (WHERE amount < 0), 0)
            AS DECIMAL(38,7)) AS net,
       COUNT(*) AS legs
FROM l GROUP BY account, date, asset"""
