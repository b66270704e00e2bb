-- Specialties ranked by name then id.
SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS rank, id, name, description FROM specializations
