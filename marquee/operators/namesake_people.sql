-- Names held by two or more people.
SELECT full_name, count(*) AS people, list(id ORDER BY id) AS person_ids
FROM person WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) >= 2
