WITH counted (check_name, violations) AS (
    SELECT 'gender_pending', count(*) - count(gender_new) FROM live_patients
    UNION ALL SELECT 'cipher_pending', count(*) - count(ssn_encrypted) FROM live_patients
    UNION ALL
    SELECT 'address_only_inline', count(coalesce(address_line1, address_line2, city, postal_code))
    FROM (
        SELECT id, address_line1, address_line2, city, postal_code FROM live_patients
        EXCEPT SELECT patient_id, line1, line2, city, postal_code FROM live_addresses
    )
    UNION ALL
    SELECT 'name_only_inline', count(doctor_name)
    FROM live_consultations c ANTI JOIN live_doctors d ON d.id = c.doctor_id
    UNION ALL
    SELECT 'not_copied', count(*)
    FROM live_consultations ANTI JOIN live_partitioned USING (id, consultation_date)
)
SELECT *, violations = 0 AS passed
FROM (FROM counted UNION ALL SELECT 'total', sum(violations)::BIGINT FROM counted)
