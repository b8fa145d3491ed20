SELECT tx_id, loaded_at, rule FROM (
    SELECT tx_id, loaded_at, 'null_client' AS rule FROM transactions_raw WHERE client_id IS NULL
    UNION ALL SELECT tx_id, loaded_at, 'null_merchant' FROM transactions_raw WHERE merchant_id IS NULL
    UNION ALL SELECT tx_id, loaded_at, 'null_amount' FROM transactions_raw WHERE amount IS NULL
    UNION ALL SELECT tx_id, loaded_at, 'bad_currency' FROM transactions_raw WHERE coalesce(currency NOT IN ('RUB', 'USD', 'EUR'), true)
    UNION ALL SELECT tx_id, loaded_at, 'bad_status' FROM transactions_raw WHERE coalesce(status NOT IN ('success', 'declined', 'pending'), true)
    UNION ALL SELECT tx_id, loaded_at, 'bad_time' FROM transactions_raw WHERE tx_ts IS NULL OR tx_ts > loaded_at
)
