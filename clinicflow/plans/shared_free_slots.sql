-- Slots that are free for all doctors of a patient's team, slot by slot.
WITH a AS (SELECT DISTINCT * FROM appointments),
d AS (SELECT id AS doctor_id FROM users WHERE role = 'doctor' AND is_deleted = FALSE AND is_active = TRUE),
h AS (SELECT doctor_id, day_of_week, arg_min(start_time, id) AS st, arg_min(end_time, id) AS et
      FROM doctor_availability WHERE doctor_id IS NOT NULL GROUP BY doctor_id, day_of_week),
s AS (SELECT d.doctor_id, CAST(x AS DATE) AS date, x + to_seconds(h.st + i * 1800) AS slot_start
      FROM d JOIN h ON h.doctor_id = d.doctor_id
      JOIN range(TIMESTAMP '2024-01-15', TIMESTAMP '2024-01-29', INTERVAL 1 DAY) c(x) ON dayofweek(x) = h.day_of_week,
      LATERAL (SELECT unnest(generate_series(0, (h.et - h.st) // 1800 - 1)) AS i) g WHERE h.et - h.st >= 1800),
f AS (SELECT s.doctor_id, s.slot_start FROM s WHERE s.slot_start > TIMESTAMP '2024-01-15 12:00:00' AND NOT EXISTS (
        SELECT 1 FROM a WHERE a.doctor_id = s.doctor_id AND CAST(a.appointment_time AS DATE) = s.date AND a.status <> 'cancelled'
        AND s.slot_start < a.appointment_time + to_minutes(a.duration_minutes) AND s.slot_start + INTERVAL 30 MINUTE > a.appointment_time)),
m AS (SELECT DISTINCT a.patient_id, a.doctor_id FROM a JOIN d ON d.doctor_id = a.doctor_id
      WHERE a.status = 'scheduled' AND a.appointment_time >= TIMESTAMP '2024-01-15 12:00:00'),
team AS (SELECT patient_id, count(*) AS doctors FROM m GROUP BY 1 HAVING count(*) > 1),
c AS (SELECT m.patient_id, f.slot_start FROM m JOIN team ON team.patient_id = m.patient_id JOIN f ON f.doctor_id = m.doctor_id
      GROUP BY m.patient_id, f.slot_start, team.doctors HAVING count(*) = team.doctors)
SELECT team.patient_id, team.doctors, count(c.slot_start) AS shared_slots, min(c.slot_start) AS first_slot
FROM team LEFT JOIN c ON c.patient_id = team.patient_id GROUP BY 1, 2
