-- with: warehouse_facts
WITH s AS (
    SELECT * FROM facts
    WHERE status = 'success' AND client_id IS NOT NULL AND merchant_id IS NOT NULL
      AND amount IS NOT NULL AND currency IS NOT NULL AND tx_ts IS NOT NULL
)
SELECT a.tx_id AS first_tx_id, b.tx_id AS second_tx_id, a.client_id, a.merchant_id, a.amount,
       CAST(abs(epoch_us(b.tx_ts) - epoch_us(a.tx_ts)) // 1000000 AS BIGINT) AS gap_seconds
FROM s a JOIN s b
  ON a.client_id = b.client_id AND a.merchant_id = b.merchant_id AND a.amount = b.amount
 AND a.currency = b.currency AND a.tx_id < b.tx_id
WHERE abs(epoch_us(b.tx_ts) - epoch_us(a.tx_ts)) <= 60000000
