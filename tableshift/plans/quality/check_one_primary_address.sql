SELECT patient_id, count(*) AS address_count, count(*) FILTER (is_primary) AS primary_count,
       if(bool_or(is_primary), 'several_primaries', 'no_primary') AS problem,
       max(id) FILTER (is_primary) AS winning_address_id
FROM live_addresses
GROUP BY patient_id
HAVING primary_count <> 1
