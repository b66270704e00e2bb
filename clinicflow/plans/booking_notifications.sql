-- Two booking messages per distinct appointment.
WITH a AS (SELECT DISTINCT * FROM appointments)
SELECT id AS appointment_id, 'doctor' AS recipient, doctor_id AS user_id,
       'New appointment booked by patient on ' || strftime(appointment_time, '%b %-d, %I:%M %p') AS message,
       FALSE AS is_read, created_at FROM a
UNION ALL
SELECT id, 'patient', patient_id,
       'Your appointment has been confirmed for ' || strftime(appointment_time, '%b %-d, %I:%M %p'),
       FALSE, created_at FROM a
