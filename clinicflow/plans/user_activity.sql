-- Ten latest audit entries per actor.
WITH a AS (SELECT DISTINCT * FROM audit_logs_all WHERE changed_by IS NOT NULL),
r AS (SELECT a.*, row_number() OVER (PARTITION BY changed_by ORDER BY changed_at DESC, id DESC) AS rank FROM a)
SELECT changed_by, CAST(rank AS INTEGER) AS rank, id, table_name, operation, changed_at, row_data FROM r WHERE rank <= 10
