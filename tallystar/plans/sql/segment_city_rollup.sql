-- with: warehouse_facts
SELECT CASE grouping(segment, city) WHEN 0 THEN 'segment_city' WHEN 1 THEN 'segment' ELSE 'all' END AS rollup_level,
       segment, city, CAST(count(*) AS BIGINT) AS tx,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38, 2)) AS sum_rub
FROM wide WHERE status = 'success'
GROUP BY ROLLUP (segment, city)
