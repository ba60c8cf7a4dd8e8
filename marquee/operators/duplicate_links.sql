-- Link rows stored more than once.
SELECT 'genre_film_work' AS link_table, film_work_id, genre_id AS ref_id, NULL::VARCHAR AS role, count(*) AS copies
FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) >= 2
UNION ALL
SELECT 'person_film_work', film_work_id, person_id, role, count(*)
FROM person_film_work GROUP BY film_work_id, person_id, role HAVING count(*) >= 2
