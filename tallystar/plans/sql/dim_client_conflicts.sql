SELECT client_id, CAST(count(DISTINCT struct_pack(city, segment)) AS BIGINT) AS n_variants,
       arg_min_null(city, struct_pack(e := exported_at, c := coalesce(city, ''))) AS first_city,
       arg_max_null(city, struct_pack(e := exported_at, c := coalesce(city, ''))) AS latest_city
FROM client_export WHERE client_id IS NOT NULL
GROUP BY client_id HAVING count(DISTINCT struct_pack(city, segment)) > 1
