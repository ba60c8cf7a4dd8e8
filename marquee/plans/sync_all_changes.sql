-- What a sync of 'movies' does to each film, and the time of its latest change.
WITH cursors AS (
  SELECT cursor_ts, coalesce(cursor_id, '') AS cursor_id FROM sync_commits
  WHERE pipeline = 'movies' AND cursor_ts IS NOT NULL ORDER BY batch_id DESC LIMIT 1),
links AS (
  SELECT film_work_id, 'genre' AS entity, genre_id AS ref FROM genre_film_work
  UNION SELECT film_work_id, 'person', person_id FROM person_film_work),
times AS (
  SELECT id, updated_at AS moment FROM film_work
  UNION ALL SELECT film_work_id, updated_at FROM links JOIN genre g ON entity = 'genre' AND ref = g.id
  UNION ALL SELECT film_work_id, updated_at FROM links JOIN person p ON entity = 'person' AND ref = p.id
  UNION ALL SELECT film_work_id, changed_at FROM link_feed
  UNION ALL SELECT film_work_id, deleted_at FROM links JOIN deletion_feed d ON links.entity = d.entity AND ref = d.id
  UNION ALL SELECT id, deleted_at FROM deletion_feed WHERE entity = 'film_work'),
films AS (
  SELECT id, 'index' AS op, max(moment) AS change_time FROM times WHERE id IN (SELECT id FROM film_work) GROUP BY id
  UNION ALL
  SELECT id, 'delete', max(deleted_at) FROM deletion_feed
  WHERE entity = 'film_work' AND id NOT IN (SELECT id FROM film_work) GROUP BY id)
SELECT films.* FROM films, cursors
WHERE change_time > cursor_ts OR change_time = cursor_ts AND id > cursor_id
