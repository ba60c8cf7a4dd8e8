-- One summary per changed entity.
SELECT entity, id, count(DISTINCT lsn) AS changes, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
       max(updated_at) AS latest_updated_at, max(received_at) AS last_received_at
FROM change_feed GROUP BY entity, id
