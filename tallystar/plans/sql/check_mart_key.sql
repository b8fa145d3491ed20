-- with: warehouse_facts
SELECT f.tx_date AS report_date, c.city, m.category, CAST(count(*) AS BIGINT) AS tx_total
FROM facts f
JOIN dim_client c ON c.client_id = f.client_id
JOIN dim_merchant m ON m.merchant_id = f.merchant_id
GROUP BY f.tx_date, c.city, m.category
HAVING f.tx_date IS NULL OR c.city IS NULL OR m.category IS NULL
