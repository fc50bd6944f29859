WITH checks (check_name, severity, at_least, at_most, observed) AS (
    SELECT 'gender_columns', 'error', 2, 2, count(*)
    FROM (DESCRIBE live_patients) WHERE column_name IN ('gender', 'gender_new')
    UNION ALL SELECT 'reference_codes', 'error', 4, 4, count(label) FROM (${gender_distribution})
    UNION ALL SELECT 'null_codes', 'error', 0, 0, count(*) - count(gender_new) FROM live_patients
    UNION ALL
    SELECT 'invalid_codes', 'error', 0, 0, count(*)
    FROM live_patients WHERE gender_new NOT IN ('M', 'F', 'NB', 'U')
)
${check_verdicts}
