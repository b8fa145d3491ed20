-- with: warehouse_facts
WITH first_run AS (
    SELECT coalesce(max(tx_id), 0) AS w FROM fact_candidates
    WHERE staged_at < TIMESTAMP '2026-10-10 00:00:00' AND NOT no_client AND NOT no_merchant
)
SELECT * FROM facts WHERE tx_id > (SELECT w FROM first_run)
