-- Non-null references with no parent row, and how many child rows hold each.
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
