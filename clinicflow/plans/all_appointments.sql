-- First admin page of fifty, latest first, with both names.
WITH a AS (SELECT DISTINCT * FROM appointments),
j AS (SELECT a.*, d.full_name AS doctor_name, p.full_name AS patient_name, p.phone AS patient_phone,
             row_number() OVER (ORDER BY a.appointment_time DESC, a.id DESC) AS rank
      FROM a JOIN users p ON p.id = a.patient_id JOIN users d ON d.id = a.doctor_id)
SELECT CAST(rank AS INTEGER) AS rank, id, appointment_time,
       strftime(appointment_time, '%b %-d, %Y') AS date, strftime(appointment_time, '%I:%M %p') AS time,
       duration_minutes, status, coalesce(notes, '') AS notes, doctor_id, doctor_name,
       upper(substr(doctor_name, 1, 1)) AS doctor_initial, patient_id, patient_name,
       upper(substr(patient_name, 1, 1)) AS patient_initial, patient_phone
FROM j WHERE rank <= 50
