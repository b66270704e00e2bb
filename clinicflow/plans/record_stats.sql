-- Live records per doctor by type, zero filled.
WITH d AS (SELECT id AS doctor_id FROM users WHERE role = 'doctor'),
r AS (SELECT doctor_id,
        count(*) FILTER (WHERE record_type = 'diagnosis') AS total_diagnoses,
        count(*) FILTER (WHERE record_type = 'prescription') AS total_prescriptions,
        count(*) FILTER (WHERE record_type = 'test') AS total_tests,
        count(*) AS total_records
      FROM medical_records WHERE is_deleted = FALSE GROUP BY doctor_id)
SELECT d.doctor_id, coalesce(total_diagnoses, 0) AS total_diagnoses,
       coalesce(total_prescriptions, 0) AS total_prescriptions,
       coalesce(total_tests, 0) AS total_tests, coalesce(total_records, 0) AS total_records
FROM d LEFT JOIN r USING (doctor_id)
