-- Brute force: every pair of one doctor's holding, positive-length appointments that overlap.
WITH a AS (SELECT DISTINCT * FROM appointments
           WHERE status IS NOT NULL AND status <> 'cancelled' AND duration_minutes > 0),
b AS (SELECT id, doctor_id, appointment_time AS s, appointment_time + to_minutes(duration_minutes) AS e FROM a)
SELECT x.doctor_id, x.id AS first_id, y.id AS second_id,
       CAST(date_diff('minute', greatest(x.s, y.s), least(x.e, y.e)) AS BIGINT) AS overlap_minutes
FROM b x JOIN b y ON x.doctor_id = y.doctor_id AND x.id < y.id AND x.s < y.e AND y.s < x.e
