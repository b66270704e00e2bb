-- Every (doctor, live patient) pair with the patient's five latest appointments with that doctor.
WITH a AS (SELECT DISTINCT * FROM appointments),
p AS (SELECT * FROM users WHERE role = 'patient' AND is_deleted = FALSE),
r AS (SELECT a.*, row_number() OVER (PARTITION BY doctor_id, patient_id ORDER BY appointment_time DESC, id DESC) AS rn
      FROM a WHERE patient_id IN (SELECT id FROM p)),
l AS (SELECT doctor_id, patient_id,
             list({'id': id, 'appointment_time': appointment_time, 'status': status, 'notes': notes,
                   'duration_minutes': duration_minutes} ORDER BY rn) AS recent_appointments
      FROM r WHERE rn <= 5 GROUP BY doctor_id, patient_id)
SELECT l.doctor_id, l.patient_id, p.full_name, p.phone, p.email, p.date_of_birth, p.created_at, l.recent_appointments
FROM l JOIN p ON p.id = l.patient_id
