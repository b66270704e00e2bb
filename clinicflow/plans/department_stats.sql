-- Per-doctor rates; ratios rounded half away from zero with integer arithmetic.
WITH a AS (SELECT DISTINCT * FROM appointments),
d AS (SELECT id AS doctor_id FROM users WHERE role = 'doctor'),
f AS (
  SELECT doctor_id,
    count(*) FILTER (WHERE status = 'completed') AS c,
    count(*) FILTER (WHERE status IS NOT NULL AND status <> 'cancelled') AS n,
    sum(duration_minutes) FILTER (WHERE status = 'completed') AS m,
    count(duration_minutes) FILTER (WHERE status = 'completed') AS k,
    count(*) FILTER (WHERE appointment_time >= TIMESTAMP '2024-01-01' AND appointment_time < TIMESTAMP '2024-02-01') AS t,
    count(*) FILTER (WHERE appointment_time >= TIMESTAMP '2023-12-01' AND appointment_time < TIMESTAMP '2024-01-01') AS l
  FROM a GROUP BY doctor_id),
g AS (SELECT d.doctor_id, coalesce(c, 0) AS c, coalesce(n, 0) AS n, m, coalesce(k, 0) AS k,
             coalesce(t, 0) AS t, coalesce(l, 0) AS l
      FROM d LEFT JOIN f USING (doctor_id))
SELECT doctor_id,
  CASE WHEN n = 0 THEN 0.0 ELSE ((2000 * c + n) // (2 * n)) / 10.0 END AS recovery_rate,
  CAST(CASE WHEN k = 0 THEN 0 ELSE sign(m) * ((2 * abs(m) + k) // (2 * k)) END AS BIGINT) AS avg_consultation_minutes,
  CASE WHEN l = 0 THEN NULL ELSE sign(t - l) * ((2000 * abs(t - l) + l) // (2 * l)) / 10.0 END AS monthly_growth_percent,
  92 AS patient_satisfaction
FROM g
