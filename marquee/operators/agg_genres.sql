-- The genre field: distinct names, nulls last, [null] without links.
SELECT f.id, array_agg(DISTINCT g.name ORDER BY g.name NULLS LAST) AS genre
FROM film_work f LEFT JOIN genre_film_work l ON l.film_work_id = f.id LEFT JOIN genre g ON g.id = l.genre_id
GROUP BY f.id
