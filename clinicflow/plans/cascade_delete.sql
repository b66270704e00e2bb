-- Hard delete of soft-deleted users unless referenced as doctor or by notifications; cascaded row counts.
WITH c AS (SELECT id AS user_id FROM users WHERE is_deleted = TRUE),
b AS (SELECT user_id, CASE
        WHEN EXISTS (SELECT 1 FROM appointments a WHERE a.doctor_id = c.user_id) THEN 'doctor_appointments'
        WHEN EXISTS (SELECT 1 FROM medical_records m WHERE m.doctor_id = c.user_id) THEN 'doctor_records'
        WHEN EXISTS (SELECT 1 FROM notifications n WHERE n.user_id = c.user_id) THEN 'notifications' END AS blocked_by
      FROM c)
SELECT user_id, blocked_by,
  CASE WHEN blocked_by IS NULL THEN (SELECT count(*) FROM appointments a WHERE a.patient_id = b.user_id) ELSE 0 END
    AS appointments_removed,
  CASE WHEN blocked_by IS NULL THEN (SELECT count(*) FROM medical_records m WHERE m.patient_id = b.user_id) ELSE 0 END
    AS records_removed,
  CASE WHEN blocked_by IS NULL THEN (SELECT count(*) FROM files f JOIN medical_records m ON m.id = f.record_id
                                     WHERE m.patient_id = b.user_id) ELSE 0 END AS files_removed,
  CASE WHEN blocked_by IS NULL THEN (SELECT count(*) FROM record_medications l JOIN medical_records m ON m.id = l.record_id
                                     WHERE m.patient_id = b.user_id) ELSE 0 END AS links_removed,
  CASE WHEN blocked_by IS NULL THEN (SELECT count(*) FROM doctor_availability d WHERE d.doctor_id = b.user_id) ELSE 0 END
    AS hours_removed
FROM b
