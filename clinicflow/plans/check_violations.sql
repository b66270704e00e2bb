-- Every (table, row, rule) breaking a declared not-null, value-set or row rule.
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
