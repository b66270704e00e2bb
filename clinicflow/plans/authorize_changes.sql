-- Change requests allowed by the row policies for their caller.
WITH a AS (SELECT DISTINCT * FROM appointments),
r AS (SELECT seq, route, actor_id, actor_role,
             CASE WHEN regexp_full_match(target_id, '[+-]?[0-9]+') THEN TRY_CAST(target_id AS BIGINT) END AS tid
      FROM write_requests
      WHERE route IN ('PATCH /appointments/:id', 'PATCH /appointments/:id/status', 'DELETE /appointments/:id',
                      'PUT /records/:id', 'DELETE /records/:id', 'PATCH /notifications/:id/read'))
SELECT seq, coalesce(CASE
  WHEN tid IS NULL OR actor_id IS NULL THEN FALSE
  WHEN route LIKE '%/appointments/%' THEN
       EXISTS (SELECT 1 FROM a WHERE a.id = tid)
       AND (actor_role = 'admin' OR EXISTS (SELECT 1 FROM a WHERE a.id = tid AND (a.patient_id = actor_id OR a.doctor_id = actor_id)))
  WHEN route LIKE '%/records/%' THEN
       EXISTS (SELECT 1 FROM medical_records m WHERE m.id = tid)
       AND (actor_role = 'admin' OR EXISTS (SELECT 1 FROM medical_records m WHERE m.id = tid AND m.doctor_id = actor_id))
  ELSE EXISTS (SELECT 1 FROM notifications n WHERE n.id = tid)
       AND (actor_role = 'admin' OR EXISTS (SELECT 1 FROM notifications n WHERE n.id = tid AND n.user_id = actor_id))
END, FALSE) AS allowed
FROM r
