-- Films missing genre links or credits.
SELECT id, no_genres, no_credits FROM (
  SELECT f.id,
         NOT EXISTS (SELECT 1 FROM genre_film_work l WHERE l.film_work_id = f.id) AS no_genres,
         NOT EXISTS (SELECT 1 FROM person_film_work l WHERE l.film_work_id = f.id) AS no_credits
  FROM film_work f) t
WHERE no_genres OR no_credits
