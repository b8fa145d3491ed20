-- with: warehouse_facts
SELECT tx_id, client_id, merchant_id, tx_ts, tx_date, amount, currency, amount_rub, status, loaded_at
FROM fact_candidates
