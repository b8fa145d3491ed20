-- with: warehouse_facts
SELECT client_id, CAST(year(tx_date) * 100 + month(tx_date) AS INTEGER) AS tx_month,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE status = 'success'), 0) AS DECIMAL(38, 2)) AS success_rub
FROM facts WHERE client_id IS NOT NULL GROUP BY ALL
