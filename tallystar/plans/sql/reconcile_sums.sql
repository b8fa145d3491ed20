-- with: warehouse_facts
WITH t AS (
    SELECT CAST(coalesce((SELECT sum(amount_rub) FROM facts WHERE status = 'success'), 0) AS DECIMAL(38, 2)) AS fact_total,
           CAST(coalesce((SELECT sum(amount_rub) FROM wide WHERE status = 'success' AND tx_date >= DATE '2026-10-03'), 0) AS DECIMAL(38, 2)) AS daily_total,
           CAST(coalesce((SELECT sum(f.amount_rub) FROM facts f JOIN dim_client c ON c.client_id = f.client_id WHERE f.status = 'success'), 0) AS DECIMAL(38, 2)) AS client_total
)
SELECT fact_total, daily_total, client_total, fact_total = daily_total AND daily_total = client_total AS ok FROM t
