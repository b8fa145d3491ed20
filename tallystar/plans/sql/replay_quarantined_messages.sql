-- with: parsed_messages
WITH commas AS (
    SELECT tx_id, client_id, merchant_id, CAST(replace(amount_text, ',', '.') AS DECIMAL(12, 2)) AS amount,
           currency, status, CAST(tx_ts AS TIMESTAMP) AS tx_ts, CAST(broker_ts AS TIMESTAMP) AS loaded_at,
           row_number() OVER (PARTITION BY tx_id ORDER BY broker_ts, msg_partition, msg_offset) AS rn
    FROM parsed
    WHERE reason = 'bad_amount' AND tx_ts IS NOT NULL AND amount_type = 'VARCHAR'
      AND regexp_full_match(amount_text, '[0-9]+,[0-9]{1,2}')
      AND TRY_CAST(replace(amount_text, ',', '.') AS DECIMAL(12, 2)) IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM commas
WHERE rn = 1 AND tx_id NOT IN (SELECT tx_id FROM stream_staged)
