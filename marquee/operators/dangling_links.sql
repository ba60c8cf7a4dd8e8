-- Links to a missing film, genre or person, per distinct link.
WITH g AS (SELECT film_work_id, genre_id AS ref_id, count(*) AS rows FROM genre_film_work GROUP BY 1, 2),
     p AS (SELECT film_work_id, person_id AS ref_id, count(*) AS rows FROM person_film_work GROUP BY 1, 2)
SELECT 'genre_film_work' AS link_table, film_work_id, ref_id, 'missing_film' AS problem, rows FROM g
 WHERE film_work_id NOT IN (SELECT id FROM film_work)
UNION ALL
SELECT 'genre_film_work', film_work_id, ref_id, 'missing_genre', rows FROM g WHERE ref_id NOT IN (SELECT id FROM genre)
UNION ALL
SELECT 'person_film_work', film_work_id, ref_id, 'missing_film', rows FROM p WHERE film_work_id NOT IN (SELECT id FROM film_work)
UNION ALL
SELECT 'person_film_work', film_work_id, ref_id, 'missing_person', rows FROM p WHERE ref_id NOT IN (SELECT id FROM person)
