-- with: warehouse_facts
SELECT tx_month, city, category, CAST(count(*) AS BIGINT) AS tx,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38, 2)) AS sum_rub
FROM wide WHERE status = 'success' AND tx_month = 202609
GROUP BY tx_month, city, category
