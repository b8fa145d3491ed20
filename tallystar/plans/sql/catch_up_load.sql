-- with: warehouse_facts
WITH first_run AS (
    SELECT coalesce(max(tx_id), 0) AS w FROM fact_candidates
    WHERE staged_at < TIMESTAMP '2026-10-10 00:00:00' AND NOT no_client AND NOT no_merchant
)
SELECT tx_id, client_id, merchant_id, tx_ts, tx_date, amount, currency, amount_rub, status,
       TIMESTAMP '2026-10-11 07:00:00' AS loaded_at
FROM fact_candidates
WHERE NOT no_client AND NOT no_merchant AND staged_at >= TIMESTAMP '2026-10-10 00:00:00'
  AND tx_id <= (SELECT w FROM first_run)
