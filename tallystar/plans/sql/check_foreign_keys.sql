-- with: warehouse_facts
SELECT tx_id, client_id, merchant_id,
       CASE WHEN no_client AND no_merchant THEN 'both' WHEN no_client THEN 'client' ELSE 'merchant' END AS missing
FROM fact_candidates WHERE no_client OR no_merchant
