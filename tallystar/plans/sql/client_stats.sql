-- with: warehouse_facts
WITH per_client AS (
    SELECT client_id, count(*) AS tx_count,
           count(*) FILTER (WHERE status = 'declined') AS tx_declined,
           sum(amount_rub) FILTER (WHERE status = 'success') AS s,
           CAST(sum(CAST(amount_rub * 100 AS HUGEINT)) FILTER (WHERE status = 'success') AS HUGEINT) AS k,
           count(amount_rub) FILTER (WHERE status = 'success') AS n,
           max(tx_ts) AS last_tx_ts
    FROM facts WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT c.client_id, c.full_name, c.city, c.segment,
       CAST(coalesce(p.tx_count, 0) AS BIGINT) AS tx_count,
       CAST(coalesce(p.s, 0) AS DECIMAL(16, 2)) AS total_rub,
       CAST(CAST(sign(p.k) * ((2 * abs(p.k) + p.n) // nullif(2 * p.n, 0)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(14, 2)) AS avg_check_rub,
       CAST(CAST((20000 * p.tx_declined + p.tx_count) // nullif(2 * p.tx_count, 0) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS declined_share,
       CAST(p.last_tx_ts AS TIMESTAMP) AS last_tx_ts,
       TIMESTAMP '2026-10-11 06:00:00' AS updated_at
FROM dim_client c LEFT JOIN per_client p ON p.client_id = c.client_id
