-- Newest live record per (doctor, patient): null created_at first, then latest, then larger id.
WITH r AS (
  SELECT doctor_id, patient_id, id AS record_id, record_type,
         row_number() OVER (PARTITION BY doctor_id, patient_id
                            ORDER BY created_at DESC NULLS FIRST, id DESC) AS rn
  FROM medical_records
  WHERE is_deleted = FALSE AND doctor_id IS NOT NULL AND patient_id IS NOT NULL)
SELECT doctor_id, patient_id, record_id, record_type FROM r WHERE rn = 1
