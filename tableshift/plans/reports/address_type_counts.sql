SELECT address_type, count(*) AS row_count,
       count(DISTINCT patient_id) FILTER (is_primary) AS patients_with_primary
FROM live_addresses
GROUP BY address_type
