-- with: warehouse_facts
WITH merged AS (
    SELECT * FROM ({merge_status_updates})
), daily AS (
    SELECT v.side, v.tx_date AS report_date, c.city, m.category, v.status, v.amount_rub
    FROM (SELECT 'before' AS side, client_id, merchant_id, tx_date, status, amount_rub FROM facts
          UNION ALL
          SELECT 'after', client_id, merchant_id, tx_date, status, amount_rub FROM merged) v
    JOIN dim_client c ON c.client_id = v.client_id
    JOIN dim_merchant m ON m.merchant_id = v.merchant_id
), compared AS (
    SELECT report_date, city, category,
           count(*) FILTER (side = 'before') AS tx_total_before, count(*) FILTER (side = 'after') AS tx_total_after,
           count(*) FILTER (side = 'before' AND status = 'success') AS tx_success_before,
           count(*) FILTER (side = 'after' AND status = 'success') AS tx_success_after,
           count(*) FILTER (side = 'before' AND status = 'declined') AS tx_declined_before,
           count(*) FILTER (side = 'after' AND status = 'declined') AS tx_declined_after,
           CAST(coalesce(sum(amount_rub) FILTER (side = 'before' AND status = 'success'), 0) AS DECIMAL(38, 2)) AS sum_rub_before,
           CAST(coalesce(sum(amount_rub) FILTER (side = 'after' AND status = 'success'), 0) AS DECIMAL(38, 2)) AS sum_rub_after
    FROM daily GROUP BY report_date, city, category
)
SELECT * FROM compared
WHERE tx_total_before <> tx_total_after OR tx_success_before <> tx_success_after
   OR tx_declined_before <> tx_declined_after OR sum_rub_before <> sum_rub_after
