-- Whether the root table has a row.
SELECT count(*) > 0 AS has_rows FROM film_work
