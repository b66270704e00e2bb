-- Unread notifications per user row.
SELECT u.id AS user_id,
       (SELECT count(*) FROM notifications n WHERE n.user_id = u.id AND n.is_read = FALSE) AS unread
FROM users u
