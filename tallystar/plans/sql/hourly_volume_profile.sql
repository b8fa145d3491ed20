-- with: warehouse_facts
SELECT CAST(isodow(tx_ts) AS INTEGER) AS weekday, CAST(hour(tx_ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE status = 'success'), 0) AS DECIMAL(38, 2)) AS success_rub
FROM facts WHERE tx_ts IS NOT NULL GROUP BY ALL
