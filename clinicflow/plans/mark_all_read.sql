-- Rows each read-all request changes: all unread rows for a user's first request, none after.
WITH r AS (SELECT seq, actor_id, row_number() OVER (PARTITION BY actor_id ORDER BY seq) AS k
           FROM write_requests WHERE route = 'PATCH /notifications/read-all')
SELECT seq, CASE WHEN actor_id IS NULL OR k > 1 THEN 0
                 ELSE (SELECT count(*) FROM notifications n WHERE n.user_id = r.actor_id AND n.is_read = FALSE) END AS marked
FROM r
