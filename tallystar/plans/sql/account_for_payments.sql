-- with: warehouse_facts
WITH staged AS (
    SELECT tx_id, count(*) AS n FROM transactions_raw GROUP BY tx_id
), traced AS (
    SELECT f.status, f.amount_rub, s.n,
           CASE WHEN no_client OR no_merchant THEN 'orphan'
                WHEN client_id IS NULL THEN 'null_client'
                WHEN merchant_id IS NULL THEN 'null_merchant'
                WHEN tx_ts IS NULL OR tx_ts < TIMESTAMP '2026-10-03 00:00:00' THEN 'outside_window'
                ELSE 'complete' END AS outcome
    FROM fact_candidates f JOIN staged s ON s.tx_id = f.tx_id
)
SELECT outcome, count(*) AS payments, CAST(sum(n) AS BIGINT) AS staged_rows,
       CAST(coalesce(sum(CASE WHEN status = 'success' THEN amount_rub END), 0) AS DECIMAL(38, 2)) AS success_rub
FROM traced GROUP BY outcome
