-- with: warehouse_facts
SELECT * FROM dim_merchant
