-- Twenty latest audit entries with actor name and role.
WITH a AS (SELECT DISTINCT * FROM audit_logs_all),
r AS (SELECT a.*, row_number() OVER (ORDER BY changed_at DESC, id DESC) AS rank FROM a)
SELECT CAST(rank AS INTEGER) AS rank, r.id, table_name, operation, changed_by, changed_at,
       u.full_name AS actor_name, u.role AS actor_role
FROM r LEFT JOIN users u ON u.id = r.changed_by WHERE rank <= 20
