-- Settings after the last request per key replaced or inserted its value.
WITH r AS (SELECT target_id AS key, json_extract_string(body, '$.value') AS v, seq FROM write_requests
           WHERE route = 'PUT /admin/settings/:key' AND target_id IS NOT NULL AND target_id <> ''
             AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.value')),
l AS (SELECT key, v FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS k FROM r) WHERE k = 1)
SELECT coalesce(s.key, l.key) AS key, CASE WHEN l.key IS NOT NULL THEN l.v ELSE s.value END AS value,
       CASE WHEN l.key IS NOT NULL THEN TIMESTAMP '2024-01-15 12:00:00' ELSE s.updated_at END AS updated_at
FROM system_settings s FULL JOIN l ON l.key = s.key
