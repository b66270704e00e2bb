-- Fifty most recently seen live patients per doctor.
WITH a AS (SELECT DISTINCT * FROM appointments),
v AS (SELECT doctor_id, patient_id, max(appointment_time) AS last_visit, count(*) AS total_visits
      FROM a GROUP BY 1, 2),
j AS (SELECT v.*, u.full_name, u.phone, u.email, u.created_at,
             row_number() OVER (PARTITION BY v.doctor_id ORDER BY v.last_visit DESC, v.patient_id DESC) AS rank
      FROM v JOIN users u ON u.id = v.patient_id AND u.role = 'patient' AND u.is_deleted = FALSE)
SELECT doctor_id, CAST(rank AS INTEGER) AS rank, patient_id, full_name, upper(substr(full_name, 1, 1)) AS initial,
       phone, email, created_at, last_visit, total_visits
FROM j WHERE rank <= 50
