SELECT patient_id, count(*) AS address_count, count(*) FILTER (is_primary) AS primary_count,
       if(bool_or(is_primary), 'several_primaries', 'no_primary') AS problem
FROM (${merge_address_changes})
GROUP BY patient_id
HAVING primary_count <> 1
