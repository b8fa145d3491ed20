-- with: warehouse_facts
WITH daily AS (
    SELECT client_id, tx_date, CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38, 2)) AS day_rub
    FROM facts
    WHERE status = 'success' AND client_id IS NOT NULL AND tx_date IS NOT NULL
    GROUP BY client_id, tx_date
)
SELECT client_id, tx_date, day_rub,
       CAST(sum(day_rub) OVER (PARTITION BY client_id ORDER BY tx_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS cumulative_rub
FROM daily
