-- Newest time of the film, of its credited people and of its genres.
SELECT f.id, f.updated_at AS film_updated_at, p.t AS person_updated_at, g.t AS genre_updated_at
FROM film_work f
LEFT JOIN (SELECT l.film_work_id, max(p.updated_at) AS t FROM person_film_work l JOIN person p ON p.id = l.person_id GROUP BY 1) p
       ON p.film_work_id = f.id
LEFT JOIN (SELECT l.film_work_id, max(g.updated_at) AS t FROM genre_film_work l JOIN genre g ON g.id = l.genre_id GROUP BY 1) g
       ON g.film_work_id = f.id
