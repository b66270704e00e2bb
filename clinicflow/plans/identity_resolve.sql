-- Each stored email or phone resolved to the smallest live active user id naming it.
WITH ids AS (
  SELECT email AS identifier FROM users WHERE email IS NOT NULL AND email <> ''
  UNION SELECT phone FROM users WHERE phone IS NOT NULL AND phone <> ''),
m AS (SELECT i.identifier, u.id FROM ids i JOIN users u
      ON (u.email = i.identifier OR u.phone = i.identifier) AND u.is_deleted = FALSE AND u.is_active = TRUE)
SELECT i.identifier, min(m.id) AS user_id, count(DISTINCT m.id) AS matches
FROM ids i LEFT JOIN m USING (identifier) GROUP BY i.identifier
