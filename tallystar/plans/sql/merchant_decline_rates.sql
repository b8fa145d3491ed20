-- with: warehouse_facts
SELECT merchant_id, CAST(count(*) AS BIGINT) AS tx_total,
       CAST(count(*) FILTER (WHERE status = 'declined') AS BIGINT) AS tx_declined,
       CAST(CAST((20000 * count(*) FILTER (WHERE status = 'declined') + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS declined_share
FROM facts WHERE merchant_id IS NOT NULL
GROUP BY merchant_id HAVING count(*) >= 100
