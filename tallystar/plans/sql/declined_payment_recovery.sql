-- with: warehouse_facts
WITH declined AS (
    SELECT m.category, f.amount_rub,
           EXISTS (SELECT 1 FROM facts s
                   WHERE s.status = 'success' AND s.client_id = f.client_id AND s.merchant_id = f.merchant_id
                     AND s.tx_ts > f.tx_ts AND s.tx_ts <= f.tx_ts + INTERVAL 24 HOUR) AS recovered
    FROM facts f JOIN dim_merchant m ON m.merchant_id = f.merchant_id
    WHERE f.status = 'declined'
)
SELECT category, count(*) AS declined_tx, count(*) FILTER (WHERE recovered) AS recovered_tx,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE NOT recovered), 0) AS DECIMAL(38, 2)) AS lost_rub
FROM declined GROUP BY category
