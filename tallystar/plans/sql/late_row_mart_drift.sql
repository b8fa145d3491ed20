-- with: warehouse_facts
SELECT f.tx_date AS report_date, CAST(f.staged_at AS DATE) AS refresh_date,
       f.tx_date >= CAST(f.staged_at AS DATE) - 7 AS in_window,
       count(DISTINCT (coalesce('=' || c.city, ''), coalesce('=' || m.category, ''))) AS late_groups,
       count(*) AS late_tx,
       CAST(coalesce(sum(CASE WHEN f.status = 'success' THEN f.amount_rub END), 0) AS DECIMAL(38, 2)) AS late_sum_rub
FROM fact_candidates f
JOIN dim_client c ON c.client_id = f.client_id
JOIN dim_merchant m ON m.merchant_id = f.merchant_id
WHERE CAST(f.staged_at AS DATE) > f.tx_date
GROUP BY 1, 2, 3
