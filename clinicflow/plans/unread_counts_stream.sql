-- Unread messages per user seen in notifications, each id once.
SELECT user_id, count(DISTINCT id) FILTER (WHERE is_read = FALSE) AS unread FROM notifications GROUP BY user_id
