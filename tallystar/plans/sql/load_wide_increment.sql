-- with: warehouse_facts
WITH first_run AS (
    SELECT coalesce(max(f.tx_id), 0) AS w
    FROM fact_candidates f
    JOIN dim_client c ON c.client_id = f.client_id
    JOIN dim_merchant m ON m.merchant_id = f.merchant_id
    WHERE f.staged_at < TIMESTAMP '2026-10-10 00:00:00' AND NOT f.no_client AND NOT f.no_merchant
)
SELECT * FROM wide WHERE tx_id > (SELECT w FROM first_run)
