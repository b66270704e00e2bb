-- Thirty-minute slots of live, active doctors' weekly hours, checked against bookings of the same day.
WITH a AS (SELECT DISTINCT * FROM appointments
           WHERE status IS NOT NULL AND status <> 'cancelled' AND duration_minutes IS NOT NULL),
d AS (SELECT id AS doctor_id FROM users WHERE role = 'doctor' AND is_deleted = FALSE AND is_active = TRUE),
h AS (SELECT doctor_id, day_of_week, arg_min(start_time, id) AS st, arg_min(end_time, id) AS et
      FROM doctor_availability WHERE doctor_id IS NOT NULL GROUP BY doctor_id, day_of_week),
cal AS (SELECT CAST(x AS DATE) AS date, dayofweek(x) AS dow
        FROM range(TIMESTAMP '2024-01-15', TIMESTAMP '2024-01-22', INTERVAL 1 DAY) t(x)),
n AS (SELECT d.doctor_id, cal.date, h.st, (h.et - h.st) // 1800 AS k
      FROM d JOIN h ON h.doctor_id = d.doctor_id JOIN cal ON cal.dow = h.day_of_week),
s AS (SELECT doctor_id, date, CAST(date AS TIMESTAMP) + to_seconds(st + i * 1800) AS slot_start
      FROM n, LATERAL (SELECT unnest(generate_series(0, k - 1)) AS i) g WHERE k > 0),
f AS (SELECT s.doctor_id, s.slot_start,
             EXISTS (SELECT 1 FROM a WHERE a.doctor_id = s.doctor_id AND CAST(a.appointment_time AS DATE) = s.date
                     AND s.slot_start < a.appointment_time + to_minutes(a.duration_minutes)
                     AND s.slot_start + INTERVAL 30 MINUTE > a.appointment_time) AS booked
      FROM s)
SELECT doctor_id, slot_start, strftime(slot_start, '%I:%M %p') AS time_label, booked,
       slot_start > TIMESTAMP '2024-01-15 12:00:00' AND NOT booked AS available
FROM f
