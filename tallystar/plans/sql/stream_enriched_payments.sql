-- with: warehouse_facts, parsed_messages
SELECT s.tx_id, s.tx_ts, s.client_id, c.city, c.segment, s.merchant_id, m.category,
       CAST(s.amount * CASE WHEN s.currency = 'USD' THEN 90 WHEN s.currency = 'EUR' THEN 100 ELSE 1 END AS DECIMAL(14, 2)) AS amount_rub,
       s.status
FROM stream_staged s
JOIN dim_client c ON c.client_id = s.client_id
JOIN dim_merchant m ON m.merchant_id = s.merchant_id
