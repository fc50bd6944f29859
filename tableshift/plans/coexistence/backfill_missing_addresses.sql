SELECT (SELECT coalesce(max(id), 0) FROM live_addresses) + row_number() OVER (ORDER BY p.id) AS id,
       p.id AS patient_id, 'HOME' AS address_type, address_line1 AS line1, address_line2 AS line2,
       city, postal_code, 'France' AS country,
       p.id NOT IN (SELECT patient_id FROM live_addresses WHERE is_primary) AS is_primary,
       TIMESTAMP '2026-03-15 02:30:00' AS created_at
FROM (
    SELECT id, address_line1, address_line2, city, postal_code FROM live_patients
    EXCEPT SELECT patient_id, line1, line2, city, postal_code FROM live_addresses
) p
WHERE address_line1 || city || postal_code IS NOT NULL
