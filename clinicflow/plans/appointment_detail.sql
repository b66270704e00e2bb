-- Targeted appointments of change requests, when the caller is the doctor.
WITH a AS (SELECT DISTINCT * FROM appointments),
r AS (SELECT seq, actor_id, TRY_CAST(target_id AS BIGINT) AS tid FROM write_requests
      WHERE route IN ('PATCH /appointments/:id', 'PATCH /appointments/:id/status', 'DELETE /appointments/:id')
        AND regexp_full_match(target_id, '[+-]?[0-9]+'))
SELECT r.seq, a.id, a.appointment_time, a.duration_minutes, a.status, a.notes, a.created_at, a.patient_id,
       u.full_name AS patient_name, u.phone AS patient_phone, u.email AS patient_email
FROM r JOIN a ON a.id = r.tid AND a.doctor_id = r.actor_id JOIN users u ON u.id = a.patient_id
