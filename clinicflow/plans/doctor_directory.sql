-- Live, active doctors by name with specialty and visit counts.
WITH a AS (SELECT DISTINCT * FROM appointments),
c AS (SELECT doctor_id,
        count(*) FILTER (WHERE status = 'completed') AS total_completed,
        count(*) FILTER (WHERE status = 'scheduled' AND appointment_time >= TIMESTAMP '2024-01-15'
                         AND appointment_time < TIMESTAMP '2024-01-16') AS todays_count
      FROM a GROUP BY doctor_id)
SELECT CAST(row_number() OVER (ORDER BY u.full_name, u.id) AS INTEGER) AS position, u.id, u.full_name, u.phone,
       CASE WHEN s.name IS NULL OR s.name = '' THEN 'General' ELSE s.name END AS specialization,
       s.id AS specialization_id, coalesce(c.total_completed, 0) AS total_completed,
       coalesce(c.todays_count, 0) AS todays_count
FROM users u LEFT JOIN specializations s ON s.id = u.specialization_id LEFT JOIN c ON c.doctor_id = u.id
WHERE u.role = 'doctor' AND u.is_deleted = FALSE AND u.is_active = TRUE
