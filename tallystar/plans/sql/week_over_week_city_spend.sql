-- with: warehouse_facts
WITH weekly AS (
    SELECT city, CAST(date_trunc('week', tx_date) AS DATE) AS week_start,
           CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38, 2)) AS sum_rub
    FROM wide WHERE status = 'success' GROUP BY ALL
), paired AS (
    SELECT w.city, w.week_start, w.sum_rub, p.sum_rub AS prev_sum_rub,
           CAST((w.sum_rub - p.sum_rub) * 100 AS HUGEINT) AS k, CAST(p.sum_rub * 100 AS HUGEINT) AS d
    FROM weekly w LEFT JOIN weekly p
      ON p.city IS NOT DISTINCT FROM w.city AND p.week_start = w.week_start - INTERVAL 7 DAY
)
SELECT city, week_start, sum_rub, prev_sum_rub,
       CAST(CAST(sign(k) * sign(d) * ((2 * abs(k) * 10000 + abs(d)) // nullif(2 * abs(d), 0)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS change_pct
FROM paired
