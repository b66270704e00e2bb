-- First page of fifty live users, newest first, with specialty and labels.
WITH r AS (SELECT u.*, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS rank
           FROM users u WHERE is_deleted = FALSE)
SELECT CAST(rank AS INTEGER) AS rank, r.id, full_name, email, phone, role, is_active, created_at,
       s.name AS specialization, upper(substr(full_name, 1, 1)) AS initial,
       strftime(created_at, '%b %-d, %Y') AS joined
FROM r LEFT JOIN specializations s ON s.id = r.specialization_id WHERE rank <= 50
