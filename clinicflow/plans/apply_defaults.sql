-- Booking requests as appointment rows: new ids are the stored maximum plus seq.
WITH r AS (SELECT seq, actor_id, body FROM write_requests
           WHERE route = 'POST /appointments' AND json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (SELECT seq, actor_id, json_extract_string(body, '$.patient_id') AS patient_id,
             json_extract_string(body, '$.appointment_time') AS t,
             TRY_CAST(json_extract_string(body, '$.duration_minutes') AS INTEGER) AS d,
             json_extract_string(body, '$.notes') AS notes FROM r)
SELECT seq, (SELECT max(id) FROM appointments) + seq AS id, patient_id, actor_id AS doctor_id,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?')
            THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS appointment_time,
       CAST(coalesce(d, 30) AS INTEGER) AS duration_minutes, 'scheduled' AS status, notes,
       TIMESTAMP '2024-01-15 12:00:00' AS created_at, TIMESTAMP '2024-01-15 12:00:00' AS updated_at
FROM f
