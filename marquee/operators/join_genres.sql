-- Flat film -> genre link -> genre rows.
SELECT f.id, l.genre_id, g.name, g.updated_at AS genre_updated_at
FROM film_work f LEFT JOIN genre_film_work l ON l.film_work_id = f.id LEFT JOIN genre g ON g.id = l.genre_id
