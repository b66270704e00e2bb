-- Read requests accepted when the caller owns the targeted notification.
SELECT w.seq, n.id IS NOT NULL AS accepted, CASE WHEN n.id IS NULL THEN 'not_found' END AS reason
FROM write_requests w LEFT JOIN notifications n
  ON regexp_full_match(w.target_id, '[+-]?[0-9]+') AND n.id = TRY_CAST(w.target_id AS BIGINT) AND n.user_id = w.actor_id
WHERE w.route = 'PATCH /notifications/:id/read'
