WITH checks (check_name, severity, at_least, at_most, observed) AS (
    SELECT 'required_columns', 'error', 5, NULL, count(*)
    FROM (DESCRIBE live_doctors)
    WHERE column_name IN ('id', 'rpps_number', 'first_name', 'last_name', 'specialty', 'email')
    UNION ALL
    SELECT 'link_column', 'error', 1, 1, count(*)
    FROM (DESCRIBE live_consultations) WHERE column_name = 'doctor_id'
    UNION ALL SELECT 'doctor_rows', 'error', 3, 10, count(*) FROM live_doctors
    UNION ALL SELECT 'linked_rows', 'error', 1, NULL, count(doctor_id) FROM live_consultations
    UNION ALL
    SELECT 'repeated_numbers', 'error', 0, 0, count(*)
    FROM (SELECT rpps_number FROM live_doctors GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'null_names', 'error', 0, 0, count(*) - count(doctor_name) FROM live_consultations
    UNION ALL
    SELECT 'unknown_doctors', 'warning', 0, 0, count(doctor_id)
    FROM live_consultations WHERE doctor_id NOT IN (SELECT id FROM live_doctors)
)
${check_verdicts}
