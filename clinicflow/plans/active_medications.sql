-- Medicines with a running course per patient, at noon of 15 January 2024.
WITH c AS (SELECT r.patient_id, m.medication_id, r.doctor_id, r.created_at AS s,
                  r.created_at + to_days(m.duration_days) AS e
           FROM (SELECT DISTINCT * FROM record_medications) m JOIN medical_records r ON r.id = m.record_id
           WHERE r.is_deleted = false AND r.patient_id IS NOT NULL AND r.created_at IS NOT NULL)
SELECT c.patient_id, c.medication_id, any_value(n.name) AS medication, count(*) AS courses,
       count(DISTINCT c.doctor_id) AS doctors, min(s) AS started_at,
       CASE WHEN bool_or(e IS NULL) THEN NULL ELSE max(e) END AS ends_at
FROM c LEFT JOIN medications n ON n.id = c.medication_id
WHERE s <= TIMESTAMP '2024-01-15 12:00:00' AND (e IS NULL OR e > TIMESTAMP '2024-01-15 12:00:00')
GROUP BY 1, 2
