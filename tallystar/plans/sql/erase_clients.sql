-- with: warehouse_facts
WITH mart AS (
    SELECT tx_date, city, category, bool_or(client_id NOT IN (1, 2, 3)) AS stays,
           sum(amount_rub) FILTER (WHERE status = 'success' AND client_id NOT IN (1, 2, 3)) AS rub
    FROM wide GROUP BY ALL
), counted AS (
    SELECT 'transactions_raw' AS table_name, client_id, NULL AS rub FROM transactions_raw
    UNION ALL SELECT 'dim_client', client_id, NULL FROM dim_client
    UNION ALL SELECT 'quarantine', client_id, NULL FROM quarantine
    UNION ALL SELECT 'fact_transactions', client_id, CASE WHEN status = 'success' THEN amount_rub ELSE 0 END FROM facts
    UNION ALL SELECT 'transactions_wide', client_id, CASE WHEN status = 'success' THEN amount_rub ELSE 0 END FROM wide
    UNION ALL SELECT 'client_stats', c.client_id, coalesce(sum(f.amount_rub) FILTER (WHERE f.status = 'success'), 0)
              FROM dim_client c LEFT JOIN facts f ON f.client_id = c.client_id GROUP BY c.client_id
    UNION ALL SELECT 'daily_city_category', CASE WHEN stays THEN 0 ELSE 1 END, coalesce(rub, 0) FROM mart
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE coalesce(client_id, 0) NOT IN (1, 2, 3)) AS rows_after,
       CAST(CASE WHEN table_name IN ('transactions_raw', 'dim_client', 'quarantine') THEN NULL
            ELSE coalesce(sum(rub) FILTER (WHERE coalesce(client_id, 0) NOT IN (1, 2, 3)), 0) END AS DECIMAL(38, 2)) AS success_rub_after
FROM counted GROUP BY table_name
