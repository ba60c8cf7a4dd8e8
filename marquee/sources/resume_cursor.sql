-- Last confirmed cursor and next batch per pipeline.
WITH last AS (SELECT pipeline, max(batch_id) AS batch_id FROM sync_commits WHERE cursor_ts IS NOT NULL GROUP BY pipeline),
     pick AS (SELECT DISTINCT c.pipeline, c.batch_id, c.cursor_ts, c.cursor_id
              FROM sync_commits c JOIN last l ON l.pipeline = c.pipeline AND l.batch_id = c.batch_id
              WHERE c.cursor_ts IS NOT NULL)
SELECT p.pipeline, k.batch_id, coalesce(k.cursor_ts, TIMESTAMPTZ '1700-01-01 00:00:00+00') AS cursor_ts,
       k.cursor_id, coalesce(k.batch_id, 0) + 1 AS next_batch_id
FROM (SELECT DISTINCT pipeline FROM sync_commits) p LEFT JOIN pick k ON k.pipeline = p.pipeline
