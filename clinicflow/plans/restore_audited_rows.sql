-- The latest audit entry of every row up to noon of 15 January 2024.
WITH a AS (SELECT *, CASE WHEN json_valid(row_data) AND json_type(row_data) = 'OBJECT' THEN
                  row_data ->> (CASE WHEN table_name = 'system_settings' THEN '$.key' ELSE '$.id' END) END AS row_key
           FROM audit_logs_all WHERE changed_at <= TIMESTAMP '2024-01-15 12:00:00')
SELECT table_name, row_key, operation IS DISTINCT FROM 'DELETE' AS present, changed_at AS since, row_data
FROM a WHERE row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY changed_at DESC, id DESC) = 1
