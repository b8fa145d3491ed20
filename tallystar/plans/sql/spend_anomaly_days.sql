-- with: warehouse_facts
WITH daily AS (
    SELECT f.tx_date AS report_date, c.city, m.category,
           CAST(coalesce(sum(f.amount_rub) FILTER (WHERE f.status = 'success'), 0) AS DECIMAL(16, 2)) AS sum_rub
    FROM facts f
    JOIN dim_client c ON c.client_id = f.client_id
    JOIN dim_merchant m ON m.merchant_id = f.merchant_id
    GROUP BY f.tx_date, c.city, m.category
), pairs AS (
    SELECT DISTINCT city, category FROM daily
), calendar AS (
    SELECT p.city, p.category, CAST(d.generate_series AS DATE) AS report_date
    FROM pairs p, generate_series(DATE '2026-08-01', DATE '2026-10-10', INTERVAL 1 DAY) d
), dense AS (
    SELECT k.city, k.category, k.report_date, coalesce(CAST(d.sum_rub * 100 AS HUGEINT), 0) AS k
    FROM calendar k LEFT JOIN daily d
      ON d.report_date = k.report_date AND d.city IS NOT DISTINCT FROM k.city
     AND d.category IS NOT DISTINCT FROM k.category
), moments AS (
    SELECT city, category, report_date, k,
           sum(k) OVER w AS s1, sum(k * k) OVER w AS s2, count(*) OVER w AS n
    FROM dense
    WINDOW w AS (PARTITION BY city, category ORDER BY report_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), scored AS (
    SELECT city, category, report_date, CAST(k AS DOUBLE) / 100.0 AS sum_rub,
           CAST(s1 AS DOUBLE) / 2800.0 AS baseline_mean,
           sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE) / 7560000.0) AS baseline_std
    FROM moments
    WHERE report_date >= DATE '2026-08-29' AND n = 28 AND 28 * s2 - s1 * s1 > 0
)
SELECT city, category, report_date, sum_rub, baseline_mean, baseline_std,
       (sum_rub - baseline_mean) / baseline_std AS z
FROM scored
WHERE abs((sum_rub - baseline_mean) / baseline_std) >= 3
