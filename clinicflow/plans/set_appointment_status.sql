-- Status requests checked for value, ownership and time.
WITH a AS (SELECT DISTINCT * FROM appointments),
r AS (SELECT w.seq, CASE WHEN json_valid(w.body) AND json_type(w.body) = 'OBJECT'
                         THEN nullif(json_extract_string(w.body, '$.status'), '') END AS st,
             a.id AS aid, a.appointment_time
      FROM write_requests w LEFT JOIN a ON regexp_full_match(w.target_id, '[+-]?[0-9]+')
           AND a.id = TRY_CAST(w.target_id AS BIGINT) AND a.doctor_id = w.actor_id
      WHERE w.route = 'PATCH /appointments/:id/status'),
x AS (SELECT seq, st, CASE WHEN st IS NULL OR st NOT IN ('scheduled', 'completed', 'cancelled') THEN 'bad_status'
                           WHEN aid IS NULL THEN 'not_found'
                           WHEN appointment_time < TIMESTAMP '2024-01-15 12:00:00' THEN 'past' END AS reason FROM r)
SELECT seq, reason IS NULL AS accepted, reason, CASE WHEN reason IS NULL THEN st END AS status_after FROM x
