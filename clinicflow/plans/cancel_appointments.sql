-- Cancellations: owner only, scheduled only, first accepted per appointment.
WITH a AS (SELECT DISTINCT * FROM appointments),
r AS (SELECT w.seq, a.id AS aid, a.status, a.appointment_time
      FROM write_requests w LEFT JOIN a ON regexp_full_match(w.target_id, '[+-]?[0-9]+')
           AND a.id = TRY_CAST(w.target_id AS BIGINT) AND a.doctor_id = w.actor_id
      WHERE w.route = 'DELETE /appointments/:id'),
k AS (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY seq) AS nth FROM r),
x AS (SELECT seq, CASE WHEN aid IS NULL THEN 'not_found'
                       WHEN status IS DISTINCT FROM 'scheduled' THEN 'not_scheduled'
                       WHEN appointment_time < TIMESTAMP '2024-01-15 12:00:00' THEN 'past'
                       WHEN nth > 1 THEN 'not_scheduled' END AS reason FROM k)
SELECT seq, reason IS NULL AS accepted, reason FROM x
