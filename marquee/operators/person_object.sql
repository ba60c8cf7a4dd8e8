-- Each person as an {id, name} object.
SELECT id, {'id': id, 'name': full_name} AS person FROM person
