-- with: warehouse_facts
SELECT * FROM facts
