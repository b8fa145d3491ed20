-- with: warehouse_facts
WITH per AS (
    SELECT category, merchant_id, CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38, 2)) AS sum_rub,
           CAST(count(*) AS BIGINT) AS tx
    FROM wide WHERE status = 'success' GROUP BY category, merchant_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY sum_rub DESC, merchant_id) AS INTEGER) AS merchant_rank
    FROM per
)
SELECT category, merchant_rank, merchant_id, sum_rub, tx FROM ranked WHERE merchant_rank <= 5
