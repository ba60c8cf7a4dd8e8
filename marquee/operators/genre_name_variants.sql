-- Genre names equal after lower-casing and trimming, with their films.
WITH named AS (SELECT id, name, lower(trim(name)) AS normalised FROM genre WHERE name IS NOT NULL),
     groups AS (SELECT normalised, list(DISTINCT name ORDER BY name) AS names, list(DISTINCT id ORDER BY id) AS genre_ids
                FROM named GROUP BY normalised HAVING count(DISTINCT name) >= 2),
     films AS (SELECT n.normalised, count(DISTINCT l.film_work_id) AS films
               FROM genre_film_work l JOIN named n ON n.id = l.genre_id JOIN film_work f ON f.id = l.film_work_id
               GROUP BY n.normalised)
SELECT g.normalised, g.names, g.genre_ids, coalesce(f.films, 0) AS films
FROM groups g LEFT JOIN films f ON f.normalised = g.normalised
