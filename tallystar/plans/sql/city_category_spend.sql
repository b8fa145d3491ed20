-- with: warehouse_facts
SELECT city, category, CAST(count(*) AS BIGINT) AS tx,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38, 2)) AS sum_rub
FROM wide WHERE status = 'success'
GROUP BY city, category
ORDER BY sum_rub DESC, city ASC NULLS FIRST, category ASC NULLS FIRST
