-- The three constraint reports in one shape.
WITH c AS (
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:full_name' AS rule FROM users x WHERE full_name IS NULL
UNION ALL
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:email' AS rule FROM users x WHERE email IS NULL
UNION ALL
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:phone' AS rule FROM users x WHERE phone IS NULL
UNION ALL
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:password_hash' AS rule FROM users x WHERE password_hash IS NULL
UNION ALL
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:role' AS rule FROM users x WHERE role IS NULL
UNION ALL
SELECT 'appointments' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:patient_id' AS rule FROM (SELECT DISTINCT * FROM appointments) x WHERE patient_id IS NULL
UNION ALL
SELECT 'appointments' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:doctor_id' AS rule FROM (SELECT DISTINCT * FROM appointments) x WHERE doctor_id IS NULL
UNION ALL
SELECT 'appointments' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:appointment_time' AS rule FROM (SELECT DISTINCT * FROM appointments) x WHERE appointment_time IS NULL
UNION ALL
SELECT 'notifications' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:user_id' AS rule FROM notifications x WHERE user_id IS NULL
UNION ALL
SELECT 'notifications' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:message' AS rule FROM notifications x WHERE message IS NULL
UNION ALL
SELECT 'files' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:file_url' AS rule FROM files x WHERE file_url IS NULL
UNION ALL
SELECT 'doctor_availability' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:day_of_week' AS rule FROM doctor_availability x WHERE day_of_week IS NULL
UNION ALL
SELECT 'doctor_availability' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:start_time' AS rule FROM doctor_availability x WHERE start_time IS NULL
UNION ALL
SELECT 'doctor_availability' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:end_time' AS rule FROM doctor_availability x WHERE end_time IS NULL
UNION ALL
SELECT 'specializations' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:name' AS rule FROM specializations x WHERE name IS NULL
UNION ALL
SELECT 'medications' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:name' AS rule FROM medications x WHERE name IS NULL
UNION ALL
SELECT 'audit_logs_all' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:table_name' AS rule FROM (SELECT DISTINCT * FROM audit_logs_all) x WHERE table_name IS NULL
UNION ALL
SELECT 'audit_logs_all' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:operation' AS rule FROM (SELECT DISTINCT * FROM audit_logs_all) x WHERE operation IS NULL
UNION ALL
SELECT 'audit_logs_all' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:changed_at' AS rule FROM (SELECT DISTINCT * FROM audit_logs_all) x WHERE changed_at IS NULL
UNION ALL
SELECT 'users', CAST(id AS VARCHAR), 'role' FROM users x WHERE role IS NOT NULL AND role NOT IN ('patient', 'doctor', 'admin')
UNION ALL
SELECT 'appointments', CAST(id AS VARCHAR), 'status' FROM (SELECT DISTINCT * FROM appointments) x WHERE status IS NOT NULL AND status NOT IN ('scheduled', 'completed', 'cancelled')
UNION ALL
SELECT 'medical_records', CAST(id AS VARCHAR), 'record_type' FROM medical_records x WHERE record_type IS NOT NULL AND record_type NOT IN ('diagnosis', 'prescription', 'test')
UNION ALL
SELECT 'files', CAST(id AS VARCHAR), 'file_type' FROM files x WHERE file_type IS NOT NULL AND file_type NOT IN ('PDF', 'JPG', 'PNG', 'DICOM')
UNION ALL
SELECT 'doctor_availability', CAST(id AS VARCHAR), 'day_of_week' FROM doctor_availability WHERE day_of_week NOT BETWEEN 0 AND 6
UNION ALL
SELECT 'appointments', CAST(id AS VARCHAR), 'same_person' FROM (SELECT DISTINCT * FROM appointments) x WHERE patient_id = doctor_id
),
u AS (
SELECT 'specializations' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM specializations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'medications' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM medications WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'appointments' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM appointments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'medical_records' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM medical_records WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'notifications' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM notifications WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'files' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM files WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'doctor_availability' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM doctor_availability WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'audit_logs_all' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM audit_logs_all WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'email' AS key_columns, CAST(email AS VARCHAR) AS key_value, count(*) AS occurrences FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'phone' AS key_columns, CAST(phone AS VARCHAR) AS key_value, count(*) AS occurrences FROM users WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1
UNION ALL
SELECT 'system_settings' AS table_name, 'key' AS key_columns, CAST(key AS VARCHAR) AS key_value, count(*) AS occurrences FROM system_settings WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1
UNION ALL
SELECT 'doctor_availability' AS table_name, 'doctor_id,day_of_week' AS key_columns, CAST(doctor_id AS VARCHAR) || '|' || CAST(day_of_week AS VARCHAR) AS key_value, count(*) AS occurrences FROM doctor_availability WHERE doctor_id IS NOT NULL AND day_of_week IS NOT NULL GROUP BY doctor_id, day_of_week HAVING count(*) > 1
UNION ALL
SELECT 'record_medications' AS table_name, 'record_id,medication_id' AS key_columns, CAST(record_id AS VARCHAR) || '|' || CAST(medication_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM record_medications WHERE record_id IS NOT NULL AND medication_id IS NOT NULL GROUP BY record_id, medication_id HAVING count(*) > 1
UNION ALL
SELECT 'audit_logs_all' AS table_name, 'id,changed_at' AS key_columns, CAST(id AS VARCHAR) || '|' || strftime(changed_at, '%Y-%m-%d %H:%M:%S.%f') AS key_value, count(*) AS occurrences FROM audit_logs_all WHERE id IS NOT NULL AND changed_at IS NOT NULL GROUP BY id, changed_at HAVING count(*) > 1
),
f AS (
SELECT 'users' AS table_name, 'specialization_id' AS column_name, CAST(x.specialization_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM users x WHERE x.specialization_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM specializations y WHERE y.id = x.specialization_id) GROUP BY x.specialization_id
UNION ALL
SELECT 'appointments' AS table_name, 'patient_id' AS column_name, CAST(x.patient_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM appointments x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.patient_id) GROUP BY x.patient_id
UNION ALL
SELECT 'appointments' AS table_name, 'doctor_id' AS column_name, CAST(x.doctor_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM appointments x WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.doctor_id) GROUP BY x.doctor_id
UNION ALL
SELECT 'medical_records' AS table_name, 'patient_id' AS column_name, CAST(x.patient_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM medical_records x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.patient_id) GROUP BY x.patient_id
UNION ALL
SELECT 'medical_records' AS table_name, 'doctor_id' AS column_name, CAST(x.doctor_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM medical_records x WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.doctor_id) GROUP BY x.doctor_id
UNION ALL
SELECT 'record_medications' AS table_name, 'record_id' AS column_name, CAST(x.record_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM record_medications x WHERE x.record_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM medical_records y WHERE y.id = x.record_id) GROUP BY x.record_id
UNION ALL
SELECT 'record_medications' AS table_name, 'medication_id' AS column_name, CAST(x.medication_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM record_medications x WHERE x.medication_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM medications y WHERE y.id = x.medication_id) GROUP BY x.medication_id
UNION ALL
SELECT 'notifications' AS table_name, 'user_id' AS column_name, CAST(x.user_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM notifications x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id) GROUP BY x.user_id
UNION ALL
SELECT 'files' AS table_name, 'record_id' AS column_name, CAST(x.record_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM files x WHERE x.record_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM medical_records y WHERE y.id = x.record_id) GROUP BY x.record_id
UNION ALL
SELECT 'doctor_availability' AS table_name, 'doctor_id' AS column_name, CAST(x.doctor_id AS VARCHAR) AS missing_key, count(*) AS "rows" FROM doctor_availability x WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.doctor_id) GROUP BY x.doctor_id
)
SELECT DISTINCT * FROM (
  SELECT 'check' AS source, table_name, rule, row_key AS value FROM c
  UNION ALL SELECT 'unique', table_name, key_columns, key_value FROM u
  UNION ALL SELECT 'fk', table_name, column_name, missing_key FROM f)
