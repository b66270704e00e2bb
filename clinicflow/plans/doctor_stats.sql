-- Four dashboard counts per doctor user, zero filled.
WITH a AS (SELECT DISTINCT * FROM appointments),
d AS (SELECT id AS doctor_id FROM users WHERE role = 'doctor'),
f AS (
  SELECT doctor_id,
         count(DISTINCT CASE WHEN status IS NOT NULL AND status <> 'cancelled' THEN patient_id END) AS total_patients,
         count(*) FILTER (WHERE status = 'scheduled' AND appointment_time >= TIMESTAMP '2024-01-15 00:00:00'
                          AND appointment_time < TIMESTAMP '2024-01-16 00:00:00') AS todays_appointments,
         count(*) FILTER (WHERE status = 'scheduled' AND appointment_time < TIMESTAMP '2024-01-15 12:00:00') AS critical_cases
  FROM a GROUP BY doctor_id),
p AS (
  SELECT r.doctor_id, count(*) AS pending_reports FROM medical_records r
  WHERE r.is_deleted = FALSE AND NOT EXISTS (SELECT 1 FROM files x WHERE x.record_id = r.id)
  GROUP BY r.doctor_id)
SELECT d.doctor_id,
       CAST(coalesce(f.total_patients, 0) AS BIGINT) AS total_patients,
       CAST(coalesce(f.todays_appointments, 0) AS BIGINT) AS todays_appointments,
       CAST(coalesce(p.pending_reports, 0) AS BIGINT) AS pending_reports,
       CAST(coalesce(f.critical_cases, 0) AS BIGINT) AS critical_cases
FROM d LEFT JOIN f ON f.doctor_id = d.doctor_id LEFT JOIN p ON p.doctor_id = d.doctor_id
