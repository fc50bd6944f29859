SELECT 'patients' AS table_name, id, 'partial_address' AS problem, 'error' AS severity
FROM patients
WHERE coalesce(address_line1, city) IS NOT NULL AND address_line1 || city || postal_code IS NULL
UNION ALL
SELECT 'patients', id, 'dropped_address', 'warning'
FROM patients
WHERE coalesce(address_line1, city) IS NULL AND coalesce(address_line2, postal_code) IS NOT NULL
UNION ALL
SELECT 'consultations', id, 'no_partition', 'error'
FROM consultations
WHERE year(consultation_date) < 2021
UNION ALL
SELECT 'consultations', id, 'long_doctor_name', 'error'
FROM consultations
WHERE doctor_name IN (SELECT source_name FROM (${expand_doctors}) WHERE length(last_name) > 100)
