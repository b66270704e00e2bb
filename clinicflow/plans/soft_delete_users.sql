-- Account deletions accepted for any existing caller.
SELECT w.seq, u.id IS NOT NULL AS accepted, CASE WHEN u.id IS NULL THEN 'not_found' END AS reason
FROM write_requests w LEFT JOIN users u ON u.id = w.actor_id WHERE w.route = 'DELETE /settings/account'
