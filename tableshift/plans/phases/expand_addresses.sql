SELECT row_number() OVER (ORDER BY p.id) AS id, p.id AS patient_id, 'HOME' AS address_type,
       address_line1 AS line1, address_line2 AS line2, city, postal_code, 'France' AS country,
       true AS is_primary, created_at
FROM patients p
WHERE address_line1 IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
