-- New record requests: caller, patient and type checked; ids are the stored maximum plus seq.
WITH r AS (SELECT seq, actor_id,
                  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN nullif(json_extract_string(body, '$.patient_id'), '') END AS pid,
                  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN nullif(json_extract_string(body, '$.record_type'), '') END AS rt
           FROM write_requests WHERE route = 'POST /records'),
x AS (SELECT r.*, CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.actor_id) THEN 'bad_actor'
                       WHEN pid IS NULL THEN 'missing_field'
                       WHEN rt IS NULL OR rt NOT IN ('diagnosis', 'prescription', 'test') THEN 'bad_type'
                       WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.pid) THEN 'patient_not_found' END AS reason
      FROM r)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM medical_records) + seq END AS record_id,
       CASE WHEN reason IS NULL THEN pid END AS patient_id, CASE WHEN reason IS NULL THEN actor_id END AS doctor_id,
       CASE WHEN reason IS NULL THEN rt END AS record_type
FROM x
