SELECT min(id) AS id
FROM patients
WHERE gender IN ('M', 'F')
  AND id NOT IN (SELECT id FROM (${check_type_bounds}) WHERE table_name = 'patients')
GROUP BY ssn
