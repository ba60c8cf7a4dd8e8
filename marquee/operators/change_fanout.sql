-- Distinct existing films linked to each changed genre or person.
WITH refs AS (SELECT DISTINCT entity, id FROM change_feed WHERE entity IN ('genre', 'person'))
SELECT r.entity, r.id,
       CASE WHEN r.entity = 'genre'
            THEN (SELECT count(DISTINCT l.film_work_id) FROM genre_film_work l JOIN film_work f ON f.id = l.film_work_id WHERE l.genre_id = r.id)
            ELSE (SELECT count(DISTINCT l.film_work_id) FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id WHERE l.person_id = r.id)
       END AS films
FROM refs r
