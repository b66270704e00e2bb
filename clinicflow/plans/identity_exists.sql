-- Whether a registration's phone, or its non-empty email, belongs to any stored user.
WITH r AS (
  SELECT seq, json_extract_string(body, '$.phone') AS phone, json_extract_string(body, '$.email') AS email
  FROM write_requests
  WHERE route = 'POST /auth/register' AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT seq,
  (EXISTS (SELECT 1 FROM users u WHERE u.phone = r.phone)
   OR (r.email IS NOT NULL AND r.email <> '' AND EXISTS (SELECT 1 FROM users u WHERE u.email = r.email))) AS "exists"
FROM r
