-- Live, active doctors with the specialty row they point to.
SELECT u.id, u.full_name, u.phone, u.email, s.name AS specialization, s.id AS specialization_id
FROM users u LEFT JOIN specializations s ON s.id = u.specialization_id
WHERE u.role = 'doctor' AND u.is_deleted = FALSE AND u.is_active = TRUE
