WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
               PARTITION BY tx_id
               ORDER BY loaded_at DESC NULLS LAST, client_id ASC NULLS FIRST,
                        merchant_id ASC NULLS FIRST, amount ASC NULLS FIRST,
                        currency ASC NULLS FIRST, status ASC NULLS FIRST,
                        tx_ts ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS rn
        FROM transactions_raw)
    WHERE rn = 1
)
SELECT tx_id, client_id, merchant_id, amount, currency, CAST(tx_ts AS TIMESTAMP) AS tx_ts,
       CAST(loaded_at AS TIMESTAMP) AS last_loaded_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-10-11 06:00:00') - epoch_us(tx_ts)) / 3600000000.0) AS BIGINT) AS hours_pending
FROM latest
WHERE status = 'pending' AND tx_ts < TIMESTAMP '2026-10-10 06:00:00'
