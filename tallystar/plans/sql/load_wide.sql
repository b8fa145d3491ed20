-- with: warehouse_facts
SELECT * FROM wide
