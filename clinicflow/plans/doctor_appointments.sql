-- First page of twenty per doctor, earliest first, with labels and patient contact.
WITH a AS (SELECT DISTINCT * FROM appointments),
j AS (SELECT a.*, u.full_name AS patient_name, u.phone AS patient_phone,
             row_number() OVER (PARTITION BY a.doctor_id ORDER BY a.appointment_time, a.id) AS rank
      FROM a JOIN users u ON u.id = a.patient_id)
SELECT doctor_id, CAST(rank AS INTEGER) AS rank, id, appointment_time,
       strftime(appointment_time, '%b %-d, %Y') AS date, strftime(appointment_time, '%I:%M %p') AS time,
       duration_minutes, status, coalesce(notes, '') AS notes, patient_id, patient_name, patient_phone,
       upper(substr(patient_name, 1, 1)) AS patient_initial
FROM j WHERE rank <= 20
