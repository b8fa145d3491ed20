-- with: warehouse_facts
SELECT tx_date, currency, CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'success'), 0) AS DECIMAL(38, 2)) AS success_amount,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE status = 'success'), 0) AS DECIMAL(38, 2)) AS success_rub
FROM facts GROUP BY tx_date, currency
