SELECT p.* EXCLUDE (gender_new, ssn_encrypted) REPLACE (
    ifnull(line1, '') AS address_line1, ifnull(line2, '') AS address_line2,
    ifnull(home.city, '') AS city, ifnull(home.postal_code, '') AS postal_code
)
FROM live_patients p LEFT JOIN (FROM live_addresses WHERE is_primary) home ON patient_id = p.id
