-- Distinct names per exact role, null when the film has no such credit.
SELECT f.id,
       array_agg(DISTINCT p.full_name ORDER BY p.full_name NULLS LAST) FILTER (WHERE l.role = 'director') AS director,
       array_agg(DISTINCT p.full_name ORDER BY p.full_name NULLS LAST) FILTER (WHERE l.role = 'actor') AS actors_names,
       array_agg(DISTINCT p.full_name ORDER BY p.full_name NULLS LAST) FILTER (WHERE l.role = 'writer') AS writers_names
FROM film_work f LEFT JOIN person_film_work l ON l.film_work_id = f.id LEFT JOIN person p ON p.id = l.person_id
GROUP BY f.id
