-- with: warehouse_facts
SELECT f.client_id, CAST(max(f.tx_ts) AS TIMESTAMP) AS last_tx_ts,
       CAST(DATE '2026-10-10' - CAST(max(f.tx_ts) AS DATE) AS INTEGER) AS days_idle
FROM facts f JOIN dim_client c ON c.client_id = f.client_id
WHERE f.tx_ts IS NOT NULL
GROUP BY f.client_id HAVING max(f.tx_ts) < TIMESTAMP '2026-09-11 00:00:00'
