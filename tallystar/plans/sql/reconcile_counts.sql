-- with: warehouse_facts
WITH first_run AS (
    SELECT coalesce(max(tx_id), 0) AS w FROM fact_candidates
    WHERE staged_at < TIMESTAMP '2026-10-10 00:00:00' AND NOT no_client AND NOT no_merchant
), counts AS (
    SELECT (SELECT count(DISTINCT tx_id) FROM transactions_raw) AS staged_ids,
           (SELECT count(*) FROM fact_candidates
            WHERE NOT no_client AND NOT no_merchant
              AND (staged_at < TIMESTAMP '2026-10-10 00:00:00' OR tx_id > (SELECT w FROM first_run))) AS fact_rows
)
SELECT CAST(staged_ids AS BIGINT) AS staged_ids, CAST(fact_rows AS BIGINT) AS fact_rows, staged_ids = fact_rows AS ok
FROM counts
