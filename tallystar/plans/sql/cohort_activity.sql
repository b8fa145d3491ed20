-- with: warehouse_facts
WITH cohorts AS (
    SELECT client_id, CAST(year(registered_at) * 100 + month(registered_at) AS INTEGER) AS cohort_month
    FROM dim_client
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), active AS (
    SELECT k.cohort_month, CAST(year(f.tx_date) * 100 + month(f.tx_date) AS INTEGER) AS tx_month,
           count(DISTINCT f.client_id) AS active_clients,
           CAST(sum(f.amount_rub) AS DECIMAL(38, 2)) AS success_rub
    FROM facts f JOIN cohorts k ON k.client_id = f.client_id
    WHERE f.status = 'success'
    GROUP BY ALL
)
SELECT a.cohort_month, a.tx_month, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_clients AS BIGINT) AS active_clients, a.success_rub
FROM active a JOIN sizes s ON s.cohort_month IS NOT DISTINCT FROM a.cohort_month
