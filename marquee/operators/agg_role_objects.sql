-- Distinct {id, name} objects of actors and writers.
SELECT f.id,
       array_agg(DISTINCT {'id': p.id, 'name': p.full_name} ORDER BY {'id': p.id, 'name': p.full_name}) FILTER (WHERE l.role = 'actor') AS actors,
       array_agg(DISTINCT {'id': p.id, 'name': p.full_name} ORDER BY {'id': p.id, 'name': p.full_name}) FILTER (WHERE l.role = 'writer') AS writers
FROM film_work f LEFT JOIN person_film_work l ON l.film_work_id = f.id LEFT JOIN person p ON p.id = l.person_id
GROUP BY f.id
