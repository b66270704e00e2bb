-- One row per distinct audit row, filed under the month of its change time.
SELECT DISTINCT id, table_name, operation, changed_by, changed_at, row_data, strftime(changed_at, '%Y_%m') AS month
FROM audit_logs_all
