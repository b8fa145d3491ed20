SELECT CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS staged_rows,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(tx_ts) > 86400000000) AS BIGINT) AS late_rows,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(tx_ts)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM transactions_raw GROUP BY 1
