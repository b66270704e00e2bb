-- Active flag after each accepted toggle, flipping once per accepted request in seq order.
WITH r AS (SELECT w.seq, w.target_id, u.is_active AS was, (u.id IS NOT NULL AND u.role <> 'admin') AS ok
           FROM write_requests w LEFT JOIN users u ON u.id = w.target_id
           WHERE w.route = 'PATCH /admin/users/:id/toggle'),
k AS (SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY target_id ORDER BY seq) AS flips FROM r)
SELECT seq, coalesce(ok, FALSE) AS accepted, CASE WHEN NOT coalesce(ok, FALSE) THEN 'not_found' END AS reason,
       CASE WHEN ok THEN CASE WHEN flips % 2 = 1 THEN NOT was ELSE was END END AS is_active_after
FROM k
