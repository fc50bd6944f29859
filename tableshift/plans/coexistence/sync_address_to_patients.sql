WITH last_write AS (
    SELECT DISTINCT ON (patient_id) *
    FROM address_changes
    WHERE op <> 'DELETE' AND is_primary
    ORDER BY change_seq DESC
)
SELECT id, address_line1, address_line2, city, postal_code, updated_at, NULL::BIGINT AS applied_seq
FROM live_patients
WHERE id NOT IN (SELECT patient_id FROM last_write)
UNION ALL
SELECT patient_id, line1, line2, city, postal_code, TIMESTAMP '2026-03-15 02:30:00', change_seq
FROM last_write
WHERE patient_id IN (SELECT id FROM live_patients)
