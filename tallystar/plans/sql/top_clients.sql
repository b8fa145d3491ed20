-- with: warehouse_facts
WITH per_client AS (
    SELECT client_id, count(*) AS tx_count, sum(amount_rub) FILTER (WHERE status = 'success') AS s
    FROM facts WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT c.client_id, c.full_name, c.city, c.segment, CAST(coalesce(p.tx_count, 0) AS BIGINT) AS tx_count,
       CAST(coalesce(p.s, 0) AS DECIMAL(16, 2)) AS total_rub
FROM dim_client c LEFT JOIN per_client p ON p.client_id = c.client_id
ORDER BY total_rub DESC, c.client_id ASC
LIMIT 10
