-- Soft deletes: owner only, live records only, first request per record.
WITH r AS (SELECT w.seq, m.id AS rid
           FROM write_requests w LEFT JOIN medical_records m ON regexp_full_match(w.target_id, '[+-]?[0-9]+')
                AND m.id = TRY_CAST(w.target_id AS BIGINT) AND m.is_deleted = FALSE AND m.doctor_id = w.actor_id
           WHERE w.route = 'DELETE /records/:id'),
k AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY seq) AS nth FROM r)
SELECT seq, (rid IS NOT NULL AND nth = 1) AS accepted,
       CASE WHEN NOT (rid IS NOT NULL AND nth = 1) THEN 'not_found' END AS reason
FROM k
