-- Credit role profile.
SELECT role, count(*) AS credits, count(DISTINCT film_work_id) AS films,
       coalesce(role IN ('actor', 'writer', 'director'), false) AS used
FROM person_film_work GROUP BY role
