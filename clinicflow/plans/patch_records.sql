-- Record patches: owner only, live only, valid type; type after each accepted request.
WITH r AS (SELECT w.seq, m.id AS rid, m.record_type AS cur,
                  CASE WHEN json_valid(w.body) AND json_type(w.body) = 'OBJECT'
                       THEN nullif(json_extract_string(w.body, '$.record_type'), '') END AS t
           FROM write_requests w LEFT JOIN medical_records m ON regexp_full_match(w.target_id, '[+-]?[0-9]+')
                AND m.id = TRY_CAST(w.target_id AS BIGINT) AND m.is_deleted = FALSE AND m.doctor_id = w.actor_id
           WHERE w.route = 'PUT /records/:id'),
x AS (SELECT *, CASE WHEN rid IS NULL THEN 'not_found'
                     WHEN t IS NOT NULL AND t NOT IN ('diagnosis', 'prescription', 'test') THEN 'bad_type' END AS reason
      FROM r)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce(last_value(CASE WHEN reason IS NULL THEN t END IGNORE NULLS)
            OVER (PARTITION BY rid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), cur) END
         AS record_type_after
FROM x
