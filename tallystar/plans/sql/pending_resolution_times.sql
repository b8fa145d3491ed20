WITH started AS (
    SELECT tx_id, min(loaded_at) AS started FROM transactions_raw WHERE status = 'pending' GROUP BY tx_id
), waits AS (
    SELECT s.tx_id, CAST(s.started AS DATE) AS pending_date,
           min(epoch_us(r.loaded_at) - epoch_us(s.started)) AS micros
    FROM started s
    LEFT JOIN transactions_raw r
      ON r.tx_id = s.tx_id AND r.status IN ('success', 'declined') AND r.loaded_at > s.started
    GROUP BY s.tx_id, s.started
)
SELECT pending_date, count(*) AS pending_tx, count(micros) AS resolved_tx,
       CAST(CAST((2 * 10000 * (count(*) - count(micros)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS DECIMAL(5, 2))
           AS never_resolved_share,
       median(micros) / 1e6 AS median_seconds, CAST(sum(micros) AS DOUBLE) / count(micros) / 1e6 AS avg_seconds, max(micros) / 1e6 AS max_seconds
FROM waits GROUP BY pending_date
