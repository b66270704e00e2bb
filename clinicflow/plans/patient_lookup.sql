-- Live patients' contact cards.
SELECT id, full_name, email, phone FROM users WHERE role = 'patient' AND is_deleted = FALSE
