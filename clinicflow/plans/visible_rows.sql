-- Rows each patient or doctor principal may read under the row policies.
WITH p AS (SELECT id FROM users WHERE role IN ('patient', 'doctor')),
a AS (SELECT DISTINCT * FROM appointments)
SELECT DISTINCT * FROM (
  SELECT p.id AS principal_id, 'users' AS table_name, p.id AS row_id FROM p
  UNION ALL SELECT p.id, 'appointments', CAST(a.id AS VARCHAR) FROM p JOIN a ON a.patient_id = p.id OR a.doctor_id = p.id
  UNION ALL SELECT p.id, 'medical_records', CAST(r.id AS VARCHAR) FROM p JOIN medical_records r
            ON r.patient_id = p.id OR r.doctor_id = p.id
  UNION ALL SELECT p.id, 'notifications', CAST(n.id AS VARCHAR) FROM p JOIN notifications n ON n.user_id = p.id)
