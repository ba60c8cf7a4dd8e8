-- Each film that an event touches: what becomes of its document, and how many events touch it.
-- late_events and oldest_change count only events that a cursor of 'movies' had already passed.
WITH events AS (
  SELECT DISTINCT 'change' AS feed, lsn, entity, id, updated_at AS moment, received_at FROM change_feed
  UNION ALL SELECT DISTINCT 'link', lsn, 'film_work', film_work_id, changed_at, received_at FROM link_feed
  UNION ALL SELECT DISTINCT 'deletion', lsn, entity, id, deleted_at, received_at FROM deletion_feed),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM sync_commits c WHERE c.pipeline = 'movies' AND c.committed_at < events.received_at
                    AND c.cursor_ts >= events.moment) AS late
  FROM events),
touches AS (
  SELECT id AS film, feed, lsn, moment, late FROM marked WHERE entity = 'film_work'
  UNION SELECT film_work_id, feed, lsn, moment, late FROM marked JOIN genre_film_work ON entity = 'genre' AND genre_id = id
  UNION SELECT film_work_id, feed, lsn, moment, late FROM marked JOIN person_film_work ON entity = 'person' AND person_id = id)
SELECT film AS id, CASE WHEN film IN (SELECT id FROM film_work) THEN 'index' ELSE 'delete' END AS op,
       count(DISTINCT (feed, lsn)) AS events, count(DISTINCT (feed, lsn)) FILTER (late) AS late_events,
       min(moment) FILTER (late) AS oldest_change
FROM touches GROUP BY film
