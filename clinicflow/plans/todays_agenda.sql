-- Appointments on 2024-01-15 per doctor, by time, with badges.
WITH a AS (SELECT DISTINCT * FROM appointments
           WHERE appointment_time >= TIMESTAMP '2024-01-15' AND appointment_time < TIMESTAMP '2024-01-16')
SELECT a.doctor_id, a.id,
       CAST(row_number() OVER (PARTITION BY a.doctor_id ORDER BY a.appointment_time, a.id) AS INTEGER) AS position,
       a.appointment_time, strftime(a.appointment_time, '%I:%M %p') AS time, a.duration_minutes, a.status,
       CASE a.status WHEN 'scheduled' THEN 'confirmed' WHEN 'completed' THEN 'stable'
                     WHEN 'cancelled' THEN 'cancelled' ELSE 'pending' END AS badge,
       coalesce(a.notes, '') AS notes, a.patient_id, u.full_name AS patient_name,
       upper(substr(u.full_name, 1, 1)) AS initial
FROM a JOIN users u ON u.id = a.patient_id
