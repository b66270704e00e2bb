-- Appointments per doctor and month with growth over the preceding calendar month.
WITH a AS (SELECT DISTINCT * FROM appointments),
m AS (SELECT doctor_id, CAST(date_trunc('month', appointment_time) AS DATE) AS month, count(*) AS appointments
      FROM a GROUP BY 1, 2)
SELECT m.doctor_id, m.month, m.appointments, coalesce(p.appointments, 0) AS previous,
       CASE WHEN coalesce(p.appointments, 0) = 0 THEN NULL
            ELSE sign(m.appointments - p.appointments)
                 * ((2000 * abs(m.appointments - p.appointments) + p.appointments) // (2 * p.appointments)) / 10.0
       END AS growth_percent
FROM m LEFT JOIN m p ON p.doctor_id = m.doctor_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
