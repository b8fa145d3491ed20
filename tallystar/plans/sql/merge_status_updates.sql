-- with: warehouse_facts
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
), latest_clean AS (
    SELECT l.* FROM latest l
    LEFT JOIN dim_client c ON c.client_id = l.client_id
    LEFT JOIN dim_merchant m ON m.merchant_id = l.merchant_id
    WHERE NOT (l.client_id IS NOT NULL AND c.client_id IS NULL)
      AND NOT (l.merchant_id IS NOT NULL AND m.merchant_id IS NULL)
), merged AS (
    SELECT coalesce(l.tx_id, f.tx_id) AS tx_id, f.tx_id AS fact_id, l.tx_id AS latest_id,
           f.* EXCLUDE (tx_id), l.client_id AS l_client_id, l.merchant_id AS l_merchant_id,
           l.tx_ts AS l_tx_ts, l.amount AS l_amount, l.currency AS l_currency, l.status AS l_status
    FROM facts f FULL JOIN latest_clean l ON l.tx_id = f.tx_id
), decided AS (
    SELECT *, latest_id IS NOT NULL AND NOT (fact_id IS NOT NULL
              AND client_id IS NOT DISTINCT FROM l_client_id AND merchant_id IS NOT DISTINCT FROM l_merchant_id
              AND tx_ts IS NOT DISTINCT FROM l_tx_ts AND amount IS NOT DISTINCT FROM l_amount
              AND currency IS NOT DISTINCT FROM l_currency AND status IS NOT DISTINCT FROM l_status) AS take_latest
    FROM merged
)
SELECT tx_id,
       CASE WHEN take_latest THEN l_client_id ELSE client_id END AS client_id,
       CASE WHEN take_latest THEN l_merchant_id ELSE merchant_id END AS merchant_id,
       CAST(CASE WHEN take_latest THEN l_tx_ts ELSE tx_ts END AS TIMESTAMP) AS tx_ts,
       CASE WHEN take_latest THEN CAST(l_tx_ts AS DATE) ELSE tx_date END AS tx_date,
       CASE WHEN take_latest THEN l_amount ELSE amount END AS amount,
       CASE WHEN take_latest THEN l_currency ELSE currency END AS currency,
       CASE WHEN take_latest THEN CAST(l_amount * CASE WHEN l_currency = 'USD' THEN 90 WHEN l_currency = 'EUR' THEN 100 ELSE 1 END AS DECIMAL(14, 2))
            ELSE amount_rub END AS amount_rub,
       CASE WHEN take_latest THEN l_status ELSE status END AS status,
       CASE WHEN take_latest THEN TIMESTAMP '2026-10-11 07:00:00' ELSE loaded_at END AS loaded_at
FROM decided
WHERE take_latest OR fact_id IS NOT NULL
