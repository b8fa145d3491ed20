-- with: warehouse_facts
WITH ordered AS (
    SELECT *, lag(struct_pack(full_name, city, segment, registered_at)) OVER w AS prev,
           row_number() OVER w AS rn
    FROM client_export WHERE client_id IS NOT NULL
    WINDOW w AS (PARTITION BY client_id ORDER BY exported_at ASC NULLS LAST, full_name ASC NULLS FIRST,
                 city ASC NULLS FIRST, segment ASC NULLS FIRST, registered_at ASC NULLS FIRST)
), starts AS (
    SELECT * FROM ordered
    WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(full_name, city, segment, registered_at)
), history AS (
    SELECT client_id, city, segment, exported_at AS valid_from,
           lead(exported_at) OVER (PARTITION BY client_id ORDER BY exported_at) AS valid_to
    FROM starts
)
SELECT f.tx_id, f.client_id, f.tx_ts, h.city, h.segment
FROM facts f LEFT JOIN history h
  ON h.client_id = f.client_id AND h.valid_from <= f.tx_ts AND (h.valid_to IS NULL OR f.tx_ts < h.valid_to)
WHERE f.client_id IS NOT NULL
