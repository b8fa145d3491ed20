-- with: parsed_messages
SELECT client_id, CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount * CASE WHEN currency = 'USD' THEN 90 WHEN currency = 'EUR' THEN 100 ELSE 1 END)
                     FILTER (WHERE status = 'success'), 0) AS DECIMAL(38, 2)) AS success_rub,
       max(tx_ts) AS last_tx_ts
FROM stream_staged WHERE client_id IS NOT NULL GROUP BY client_id
