-- First failing validation rule of every write request.
WITH r AS (SELECT seq, route, actor_id, target_id,
                  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
           FROM write_requests),
f AS (SELECT seq, route, actor_id, target_id, b,
             nullif(json_extract_string(b, '$.patient_id'), '') AS patient_id,
             nullif(json_extract_string(b, '$.appointment_time'), '') AS appointment_time,
             nullif(json_extract_string(b, '$.status'), '') AS status,
             nullif(json_extract_string(b, '$.record_type'), '') AS record_type,
             nullif(json_extract_string(b, '$.full_name'), '') AS full_name,
             nullif(json_extract_string(b, '$.phone'), '') AS phone,
             nullif(json_extract_string(b, '$.role'), '') AS role,
             nullif(json_extract_string(b, '$.specialization_id'), '') AS spec
      FROM r),
v AS (SELECT seq, route, CASE
  WHEN b IS NULL THEN 'bad_body'
  WHEN route <> 'POST /auth/register' AND NOT coalesce(regexp_full_match(actor_id,
       '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), FALSE) THEN 'no_actor'
  WHEN route IN ('PATCH /appointments/:id', 'PATCH /appointments/:id/status', 'DELETE /appointments/:id',
                 'PUT /records/:id', 'DELETE /records/:id', 'PATCH /notifications/:id/read')
       AND NOT (coalesce(regexp_full_match(target_id, '[+-]?[0-9]+'), FALSE)
                AND TRY_CAST(target_id AS BIGINT) IS NOT NULL) THEN 'bad_target'
  WHEN (route = 'POST /appointments' AND (patient_id IS NULL OR appointment_time IS NULL))
    OR (route = 'POST /records' AND patient_id IS NULL)
    OR (route = 'PATCH /appointments/:id/status' AND status IS NULL)
    OR (route = 'POST /auth/register' AND (full_name IS NULL OR phone IS NULL OR role IS NULL)) THEN 'missing_field'
  WHEN (route IN ('PATCH /appointments/:id', 'PATCH /appointments/:id/status') AND status IS NOT NULL
        AND status NOT IN ('scheduled', 'completed', 'cancelled'))
    OR (route = 'POST /records' AND (record_type IS NULL OR record_type NOT IN ('diagnosis', 'prescription', 'test')))
    OR (route = 'PUT /records/:id' AND record_type IS NOT NULL
        AND record_type NOT IN ('diagnosis', 'prescription', 'test'))
    OR (route = 'POST /auth/register' AND (role NOT IN ('patient', 'doctor') OR (role = 'doctor' AND spec IS NULL)))
    THEN 'bad_value'
END AS reason FROM f)
SELECT seq, route, reason IS NULL AS valid, reason FROM v
