-- Distinct linked genre ids and person ids per film.
SELECT f.id,
       (SELECT list(DISTINCT genre_id ORDER BY genre_id) FROM genre_film_work WHERE film_work_id = f.id) AS genre_ids,
       (SELECT list(DISTINCT person_id ORDER BY person_id) FROM person_film_work WHERE film_work_id = f.id) AS person_ids
FROM film_work f
