WITH msg_json AS (
    SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS is_object
    FROM payment_messages
), msg_fields AS (
    SELECT topic, msg_partition, msg_offset, broker_ts, payload, is_object,
           CASE WHEN is_object THEN json_type(payload, '$.tx_id') END AS id_type,
           CASE WHEN is_object THEN json_extract_string(payload, '$.tx_id') END AS id_text,
           CASE WHEN is_object THEN json_type(payload, '$.amount') END AS amount_type,
           CASE WHEN is_object THEN json_extract_string(payload, '$.amount') END AS amount_text,
           CASE WHEN is_object THEN json_extract_string(payload, '$.tx_ts') END AS ts_text,
           CASE WHEN is_object THEN json_extract_string(payload, '$.client_id') END AS client_text,
           CASE WHEN is_object THEN json_extract_string(payload, '$.merchant_id') END AS merchant_text,
           CASE WHEN is_object THEN json_extract_string(payload, '$.currency') END AS currency,
           CASE WHEN is_object THEN json_extract_string(payload, '$.status') END AS status
    FROM msg_json
), msg_typed AS (
    SELECT *,
           CASE WHEN id_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(id_text AS BIGINT) END AS tx_id,
           CASE WHEN amount_text IS NOT NULL
                 AND TRY_CAST(amount_text AS DECIMAL(38, 18)) = TRY_CAST(TRY_CAST(amount_text AS DECIMAL(12, 2)) AS DECIMAL(38, 18))
                 AND ((amount_type IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
                      OR (amount_type = 'VARCHAR' AND regexp_full_match(amount_text, '[0-9]+(\.[0-9]{1,2})?')))
                THEN TRY_CAST(amount_text AS DECIMAL(12, 2)) END AS amount,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}')
                     THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%f')
                WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                     THEN try_strptime(substr(ts_text, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS tx_ts,
           TRY_CAST(client_text AS BIGINT) AS client_id,
           TRY_CAST(merchant_text AS BIGINT) AS merchant_id
    FROM msg_fields
), parsed AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'not_json'
                WHEN tx_id IS NULL THEN 'missing_tx_id'
                WHEN amount IS NULL THEN 'bad_amount'
                WHEN tx_ts IS NULL THEN 'bad_tx_ts' END AS reason
    FROM msg_typed
), kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY broker_ts, msg_partition, msg_offset) AS rn
        FROM parsed WHERE reason IS NULL)
    WHERE rn = 1
), stream_staged AS (
    SELECT tx_id, client_id, merchant_id, amount, currency, status, CAST(tx_ts AS TIMESTAMP) AS tx_ts,
           CAST(broker_ts AS TIMESTAMP) AS loaded_at
    FROM kept
)
