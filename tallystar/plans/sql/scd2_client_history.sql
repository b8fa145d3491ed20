WITH ordered AS (
    SELECT *, lag(struct_pack(full_name, city, segment, registered_at)) OVER w AS prev,
           row_number() OVER w AS rn
    FROM client_export WHERE client_id IS NOT NULL
    WINDOW w AS (PARTITION BY client_id ORDER BY exported_at ASC NULLS LAST, full_name ASC NULLS FIRST,
                 city ASC NULLS FIRST, segment ASC NULLS FIRST, registered_at ASC NULLS FIRST)
), starts AS (
    SELECT * FROM ordered
    WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(full_name, city, segment, registered_at)
)
SELECT client_id, full_name, city, segment, registered_at, CAST(exported_at AS TIMESTAMP) AS valid_from,
       CAST(lead(exported_at) OVER (PARTITION BY client_id ORDER BY exported_at) AS TIMESTAMP) AS valid_to,
       lead(exported_at) OVER (PARTITION BY client_id ORDER BY exported_at) IS NULL AS is_current
FROM starts
