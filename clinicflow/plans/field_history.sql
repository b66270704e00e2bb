-- Every change of a field in the audit log, by comparing each entry with the one before for the same row.
WITH e AS (SELECT DISTINCT ON (id) *, row_data ->> (CASE WHEN table_name = 'system_settings' THEN '$.key' ELSE '$.id' END) AS row_key
           FROM audit_logs_all WHERE CASE WHEN json_valid(row_data) THEN json_type(row_data) = 'OBJECT' END),
f AS (SELECT DISTINCT e.table_name, e.row_key, k.field FROM e, LATERAL (SELECT unnest(json_keys(row_data)) AS field) k
      WHERE k.field <> 'password_hash'),
v AS (SELECT e.id, f.field, e.table_name, e.row_key, e.changed_by, e.changed_at,
             CASE WHEN e.operation IS DISTINCT FROM 'DELETE' THEN e.row_data ->> ('$."' || f.field || '"') END AS new_value
      FROM e JOIN f ON f.table_name = e.table_name AND f.row_key = e.row_key),
w AS (SELECT *, lag(new_value) OVER (PARTITION BY table_name, row_key, field ORDER BY changed_at, id) AS old_value FROM v)
SELECT id, field, table_name, row_key, old_value, new_value, changed_by, changed_at FROM w
WHERE old_value IS DISTINCT FROM new_value
