-- Distinct people credited as exactly 'director', per film.
SELECT f.id, (SELECT list(DISTINCT pfw.person_id ORDER BY pfw.person_id)
              FROM person_film_work pfw WHERE pfw.film_work_id = f.id AND pfw.role = 'director') AS person_ids
FROM film_work f
