-- Brute force: each probe against every holding appointment of the caller.
WITH a AS (SELECT DISTINCT * FROM appointments WHERE status IS NOT NULL AND status <> 'cancelled'),
r AS (SELECT seq, actor_id AS doctor_id, route, target_id,
             json_extract_string(body, '$.appointment_time') AS t,
             json_extract_string(body, '$.duration_minutes') AS d
      FROM write_requests
      WHERE route IN ('POST /appointments', 'PATCH /appointments/:id') AND json_valid(body)
        AND json_type(body) = 'OBJECT'),
p AS (SELECT seq, doctor_id, TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) AS probe_start,
             CASE WHEN TRY_CAST(d AS INTEGER) IS NULL OR TRY_CAST(d AS INTEGER) = 0 THEN 30
                  ELSE TRY_CAST(d AS INTEGER) END AS probe_minutes,
             CASE WHEN route = 'PATCH /appointments/:id' AND regexp_full_match(target_id, '[+-]?[0-9]+')
                  THEN TRY_CAST(target_id AS BIGINT) END AS exclude_id
      FROM r WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?')),
q AS (SELECT * FROM p WHERE probe_start IS NOT NULL AND probe_minutes >= 0)
SELECT q.seq, q.doctor_id, q.probe_start, CAST(q.probe_minutes AS INTEGER) AS probe_minutes,
       count(a.id) AS conflicts, count(a.id) > 0 AS taken
FROM q LEFT JOIN a ON a.doctor_id = q.doctor_id AND (q.exclude_id IS NULL OR a.id <> q.exclude_id)
  AND a.appointment_time < q.probe_start + to_minutes(q.probe_minutes)
  AND (a.duration_minutes IS NULL
       OR (a.duration_minutes > 0 AND q.probe_start < a.appointment_time + to_minutes(a.duration_minutes)))
GROUP BY q.seq, q.doctor_id, q.probe_start, q.probe_minutes
