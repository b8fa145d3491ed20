-- with: parsed_messages
WITH spaced AS (
    SELECT *, coalesce(tx_ts >= lag(tx_ts) OVER (PARTITION BY client_id ORDER BY tx_ts) + INTERVAL 30 MINUTE, TRUE) AS apart
    FROM stream_staged WHERE client_id IS NOT NULL
), numbered AS (
    SELECT *, sum(CAST(apart AS INTEGER)) OVER (PARTITION BY client_id ORDER BY tx_ts ROWS UNBOUNDED PRECEDING) AS session
    FROM spaced
)
SELECT client_id, min(tx_ts) AS session_start, max(tx_ts) AS session_end, count(*) AS payments,
       count(*) FILTER (WHERE status = 'declined') AS declined,
       CAST(coalesce(sum(amount * CASE WHEN currency = 'USD' THEN 90 WHEN currency = 'EUR' THEN 100 ELSE 1 END)
                     FILTER (WHERE status = 'success'), 0) AS DECIMAL(38, 2)) AS success_rub
FROM numbered GROUP BY client_id, session
