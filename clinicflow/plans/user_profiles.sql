-- Nine profile columns of live users.
SELECT id, full_name, phone, date_of_birth, email, role, specialization_id, is_active, created_at
FROM users WHERE is_deleted = FALSE
