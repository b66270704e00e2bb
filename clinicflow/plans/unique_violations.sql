-- Key values held by more than one stored row, copies included.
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
