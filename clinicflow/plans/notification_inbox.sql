-- Twenty latest notifications per user with the user's unread total.
WITH r AS (SELECT n.*, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS rank,
                  count(*) FILTER (WHERE is_read = FALSE) OVER (PARTITION BY user_id) AS unread_total
           FROM notifications n)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, message, is_read, created_at, unread_total FROM r WHERE rank <= 20
