-- with: warehouse_facts
SELECT CAST((SELECT count(*) FROM facts) AS BIGINT) AS fact_rows,
       CAST((SELECT count(*) FROM wide) AS BIGINT) AS wide_rows,
       (SELECT count(*) FROM facts) = (SELECT count(*) FROM wide) AS ok
