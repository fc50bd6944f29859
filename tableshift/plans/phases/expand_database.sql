SELECT 'patients' AS table_name, 16 AS column_count, count(*) AS row_count, 0::BIGINT AS quarantined
FROM patients
UNION ALL SELECT 'consultations', 13, count(*), 0 FROM consultations
UNION ALL SELECT 'prescriptions', 8, count(*), 0 FROM prescriptions
UNION ALL SELECT 'gender_ref', 3, 4, 0
UNION ALL SELECT 'doctors', 7, count(DISTINCT doctor_name), 0 FROM consultations
UNION ALL
SELECT 'addresses', 10, count(address_line1 || city || postal_code),
       count(coalesce(address_line1, city)) - count(address_line1 || city || postal_code)
FROM patients
UNION ALL
SELECT 'consultations_partitioned', 13, count(*) FILTER (year(consultation_date) > 2020),
       count(*) FILTER (year(consultation_date) <= 2020)
FROM consultations
