SELECT p.id, first_name, last_name, a.id AS address_id, address_type, line1, a.city
FROM live_patients p LEFT JOIN live_addresses a ON a.patient_id = p.id
