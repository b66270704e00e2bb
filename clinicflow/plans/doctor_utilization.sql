-- Booked over available minutes per doctor and week, idle weeks between booked ones included.
WITH b AS (SELECT doctor_id, CAST(date_trunc('week', appointment_time) AS DATE) AS w, sum(duration_minutes) AS minutes
           FROM (SELECT DISTINCT * FROM appointments)
           WHERE status IS NOT NULL AND status <> 'cancelled' AND duration_minutes > 0 GROUP BY 1, 2),
weeks AS (SELECT doctor_id, CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS week_start
          FROM b GROUP BY doctor_id),
first_rows AS (SELECT * FROM doctor_availability WHERE day_of_week BETWEEN 0 AND 6
               QUALIFY row_number() OVER (PARTITION BY doctor_id, day_of_week ORDER BY id) = 1),
h AS (SELECT doctor_id, sum(greatest(end_time - start_time, 0)) / 60.0 AS minutes FROM first_rows GROUP BY doctor_id)
SELECT weeks.doctor_id, week_start, CAST(coalesce(b.minutes, 0) AS BIGINT) AS booked_minutes,
       CAST(coalesce(h.minutes, 0) AS DOUBLE) AS available_minutes,
       coalesce(b.minutes, 0) / nullif(CAST(h.minutes AS DOUBLE), 0) AS utilization
FROM weeks LEFT JOIN b ON b.doctor_id = weeks.doctor_id AND b.w = week_start LEFT JOIN h ON h.doctor_id = weeks.doctor_id
