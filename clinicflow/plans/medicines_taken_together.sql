-- Every two courses of a patient that run at the same moment, compared one by one.
WITH c AS (SELECT r.patient_id, m.medication_id, r.doctor_id, r.created_at AS s,
                  coalesce(r.created_at + to_days(m.duration_days), TIMESTAMP '9999-01-01') AS e
           FROM (SELECT DISTINCT * FROM record_medications) m JOIN medical_records r ON r.id = m.record_id
           WHERE r.is_deleted = false AND r.patient_id IS NOT NULL AND r.created_at IS NOT NULL),
p AS (SELECT x.medication_id AS a, y.medication_id AS b, x.patient_id,
             coalesce(bool_or(x.doctor_id <> y.doctor_id), false) AS apart
      FROM c x JOIN c y ON x.patient_id = y.patient_id AND x.medication_id < y.medication_id
      AND x.s < y.e AND y.s < x.e AND x.s < x.e AND y.s < y.e GROUP BY 1, 2, 3)
SELECT a AS first_id, b AS second_id, any_value(m.name) AS first_name, any_value(n.name) AS second_name,
       count(*) AS patients, count(*) FILTER (WHERE apart) AS split
FROM p LEFT JOIN medications m ON m.id = a LEFT JOIN medications n ON n.id = b GROUP BY 1, 2
