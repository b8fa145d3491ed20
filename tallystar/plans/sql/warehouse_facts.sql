WITH dim_client AS (
    SELECT client_id, full_name, city, segment, registered_at
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY client_id
                 ORDER BY exported_at ASC NULLS LAST, full_name ASC NULLS FIRST,
                          city ASC NULLS FIRST, segment ASC NULLS FIRST,
                          registered_at ASC NULLS FIRST, exported_at ASC NULLS FIRST) AS rn
          FROM client_export WHERE client_id IS NOT NULL)
    WHERE rn = 1
), dim_merchant AS (
    SELECT merchant_id, merchant_name, category
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY merchant_id
                 ORDER BY merchant_name ASC NULLS FIRST, category ASC NULLS FIRST) AS rn
          FROM merchant_export WHERE merchant_id IS NOT NULL)
    WHERE rn = 1
), staged_first AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY tx_id
                 ORDER BY loaded_at ASC NULLS LAST, client_id ASC NULLS FIRST,
                          merchant_id ASC NULLS FIRST, amount ASC NULLS FIRST,
                          currency ASC NULLS FIRST, status ASC NULLS FIRST,
                          tx_ts ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS rn
          FROM transactions_raw)
    WHERE rn = 1
), fact_candidates AS (
    SELECT s.tx_id, s.client_id, s.merchant_id, CAST(s.tx_ts AS TIMESTAMP) AS tx_ts,
           CAST(s.tx_ts AS DATE) AS tx_date, s.amount, s.currency,
           CAST(s.amount * CASE WHEN s.currency = 'USD' THEN 90
                                WHEN s.currency = 'EUR' THEN 100 ELSE 1 END AS DECIMAL(14, 2)) AS amount_rub,
           s.status, TIMESTAMP '2026-10-11 06:00:00' AS loaded_at, s.loaded_at AS staged_at,
           (s.client_id IS NOT NULL AND c.client_id IS NULL) AS no_client,
           (s.merchant_id IS NOT NULL AND m.merchant_id IS NULL) AS no_merchant
    FROM staged_first s
    LEFT JOIN dim_client c ON c.client_id = s.client_id
    LEFT JOIN dim_merchant m ON m.merchant_id = s.merchant_id
), facts AS (
    SELECT tx_id, client_id, merchant_id, tx_ts, tx_date, amount, currency, amount_rub, status, loaded_at
    FROM fact_candidates WHERE NOT no_client AND NOT no_merchant
), quarantine AS (
    SELECT * FROM fact_candidates WHERE no_client OR no_merchant
), wide AS (
    SELECT f.tx_id, CAST(date_trunc('second', f.tx_ts) AS TIMESTAMP) AS tx_ts, f.tx_date,
           f.client_id, c.city, c.segment, f.merchant_id, m.category, f.amount, f.currency,
           f.amount_rub, f.status, f.loaded_at,
           CAST(year(f.tx_date) * 100 + month(f.tx_date) AS INTEGER) AS tx_month
    FROM facts f
    JOIN dim_client c ON c.client_id = f.client_id
    JOIN dim_merchant m ON m.merchant_id = f.merchant_id
)
