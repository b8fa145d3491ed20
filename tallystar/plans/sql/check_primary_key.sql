SELECT tx_id, CAST(count(*) AS BIGINT) AS n_rows
FROM transactions_raw GROUP BY tx_id HAVING count(*) > 1 OR tx_id IS NULL
