-- Booking messages as new unread notifications, ids ordered by appointment then doctor before patient.
WITH a AS (SELECT DISTINCT * FROM appointments),
m AS (SELECT id AS appointment_id, 'doctor' AS recipient, 1 AS k, doctor_id AS user_id,
             'New appointment booked by patient on ' || strftime(appointment_time, '%b %-d, %I:%M %p') AS message FROM a
      UNION ALL
      SELECT id, 'patient', 2, patient_id,
             'Your appointment has been confirmed for ' || strftime(appointment_time, '%b %-d, %I:%M %p') FROM a)
SELECT appointment_id, recipient,
       (SELECT max(id) FROM notifications) + 2 * (appointment_id - (SELECT min(id) FROM a)) + k AS id,
       user_id, message, FALSE AS is_read, TIMESTAMP '2024-01-15 12:00:00' AS created_at
FROM m
