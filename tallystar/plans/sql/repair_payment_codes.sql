-- with: warehouse_facts
WITH bare AS (
    SELECT *, lower(trim(currency, E' \t\r\n')) AS c, lower(trim(status, E' \t\r\n')) AS s FROM facts
), repaired AS (
    SELECT *, CASE WHEN c IN ('rub', 'usd', 'eur') THEN upper(c) ELSE currency END AS currency_after,
           CASE WHEN s IN ('success', 'declined', 'pending') THEN s ELSE status END AS status_after
    FROM bare
)
SELECT tx_id, currency AS currency_before, currency_after, status AS status_before, status_after,
       amount_rub AS amount_rub_before,
       CAST(amount * CASE currency_after WHEN 'USD' THEN 90 WHEN 'EUR' THEN 100 ELSE 1 END AS DECIMAL(14, 2)) AS amount_rub_after
FROM repaired
WHERE currency IS DISTINCT FROM currency_after OR status IS DISTINCT FROM status_after
