-- with: warehouse_facts
WITH per_client AS (
    SELECT client_id, sum(amount_rub) FILTER (WHERE status = 'success') AS s
    FROM facts WHERE client_id IS NOT NULL GROUP BY client_id
), totals AS (
    SELECT c.client_id, c.city, CAST(coalesce(p.s, 0) AS DECIMAL(16, 2)) AS total_rub
    FROM dim_client c LEFT JOIN per_client p ON p.client_id = c.client_id
)
SELECT client_id, city, total_rub,
       CAST(rank() OVER (PARTITION BY city ORDER BY total_rub DESC) AS INTEGER) AS city_rank
FROM totals
