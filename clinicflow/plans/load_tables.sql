-- Stored rows and rows left after removing exact repeats, per table.
SELECT 'specializations' AS table_name, (SELECT count(*) FROM specializations) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM specializations)) AS rows_kept
UNION ALL
SELECT 'medications' AS table_name, (SELECT count(*) FROM medications) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM medications)) AS rows_kept
UNION ALL
SELECT 'system_settings' AS table_name, (SELECT count(*) FROM system_settings) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM system_settings)) AS rows_kept
UNION ALL
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS rows_kept
UNION ALL
SELECT 'appointments' AS table_name, (SELECT count(*) FROM appointments) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments)) AS rows_kept
UNION ALL
SELECT 'medical_records' AS table_name, (SELECT count(*) FROM medical_records) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM medical_records)) AS rows_kept
UNION ALL
SELECT 'record_medications' AS table_name, (SELECT count(*) FROM record_medications) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM record_medications)) AS rows_kept
UNION ALL
SELECT 'notifications' AS table_name, (SELECT count(*) FROM notifications) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM notifications)) AS rows_kept
UNION ALL
SELECT 'files' AS table_name, (SELECT count(*) FROM files) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM files)) AS rows_kept
UNION ALL
SELECT 'doctor_availability' AS table_name, (SELECT count(*) FROM doctor_availability) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM doctor_availability)) AS rows_kept
UNION ALL
SELECT 'audit_logs_all' AS table_name, (SELECT count(*) FROM audit_logs_all) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_logs_all)) AS rows_kept
UNION ALL
SELECT 'write_requests' AS table_name, (SELECT count(*) FROM write_requests) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM write_requests)) AS rows_kept
