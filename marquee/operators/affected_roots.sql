-- Films whose sync time is at or after the default cursor.
SELECT id FROM (SELECT f.id, greatest(f.updated_at, p.t, g.t) AS last_update_at
FROM film_work f
LEFT JOIN (SELECT pfw.film_work_id, max(p.updated_at) AS t
           FROM person_film_work pfw JOIN person p ON p.id = pfw.person_id GROUP BY 1) p ON p.film_work_id = f.id
LEFT JOIN (SELECT gfw.film_work_id, max(g.updated_at) AS t
           FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id GROUP BY 1) g ON g.film_work_id = f.id) t WHERE last_update_at >= TIMESTAMPTZ '2024-08-17 03:00:00.417203+00'
