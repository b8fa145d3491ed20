SELECT column_name, CAST(row_count AS BIGINT) AS row_count, CAST(nulls AS BIGINT) AS nulls,
       CAST(distinct_values AS BIGINT) AS distinct_values
FROM (
    SELECT 'tx_id' AS column_name, count(*) AS row_count, count(*) - count(tx_id) AS nulls, count(DISTINCT tx_id) AS distinct_values FROM transactions_raw
    UNION ALL SELECT 'client_id', count(*), count(*) - count(client_id), count(DISTINCT client_id) FROM transactions_raw
    UNION ALL SELECT 'merchant_id', count(*), count(*) - count(merchant_id), count(DISTINCT merchant_id) FROM transactions_raw
    UNION ALL SELECT 'amount', count(*), count(*) - count(amount), count(DISTINCT amount) FROM transactions_raw
    UNION ALL SELECT 'currency', count(*), count(*) - count(currency), count(DISTINCT currency) FROM transactions_raw
    UNION ALL SELECT 'status', count(*), count(*) - count(status), count(DISTINCT status) FROM transactions_raw
    UNION ALL SELECT 'tx_ts', count(*), count(*) - count(tx_ts), count(DISTINCT tx_ts) FROM transactions_raw
    UNION ALL SELECT 'loaded_at', count(*), count(*) - count(loaded_at), count(DISTINCT loaded_at) FROM transactions_raw
)
