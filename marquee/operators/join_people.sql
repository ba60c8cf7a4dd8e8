-- Flat film -> credit -> person rows.
SELECT f.id, l.person_id, l.role, p.full_name, p.updated_at AS person_updated_at
FROM film_work f LEFT JOIN person_film_work l ON l.film_work_id = f.id LEFT JOIN person p ON p.id = l.person_id
