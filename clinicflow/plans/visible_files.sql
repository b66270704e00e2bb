-- Files each patient or doctor principal may read through their records.
WITH p AS (SELECT id FROM users WHERE role IN ('patient', 'doctor'))
SELECT DISTINCT p.id AS principal_id, f.id AS file_id
FROM files f JOIN medical_records r ON r.id = f.record_id JOIN p ON p.id = r.patient_id OR p.id = r.doctor_id
