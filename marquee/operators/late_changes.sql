-- Changes a confirmed 'movies' cursor had passed before they arrived.
WITH c AS (SELECT batch_id, cursor_ts, committed_at FROM sync_commits WHERE pipeline = 'movies' AND cursor_ts IS NOT NULL),
     ch AS (SELECT DISTINCT lsn, entity, id, updated_at, received_at FROM change_feed WHERE updated_at IS NOT NULL)
SELECT ch.lsn, ch.entity, ch.id, ch.updated_at, ch.received_at, min(c.batch_id) AS passed_by
FROM ch JOIN c ON c.committed_at < ch.received_at AND c.cursor_ts >= ch.updated_at
GROUP BY ALL
