WITH checks (check_name, severity, at_least, at_most, observed) AS (
    SELECT 'required_columns', 'error', 3, NULL, count(*)
    FROM (DESCRIBE live_partitioned)
    WHERE column_name IN ('id', 'patient_id', 'consultation_date', 'doctor_name')
    UNION ALL SELECT 'copied_rows', 'error', 1, NULL, count(*) FROM live_partitioned
    UNION ALL
    SELECT 'count_gap', 'error', 0, 0, count(*) - (SELECT count(*) FROM live_partitioned)
    FROM live_consultations
    UNION ALL
    SELECT 'outside_ranges', 'error', 0, 0, count(*)
    FROM live_consultations WHERE year(consultation_date) < 2021
    UNION ALL
    SELECT 'repeated_keys', 'warning', 0, 0, count(*)
    FROM (SELECT id, consultation_date FROM live_partitioned GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'distinct_years', 'error', 1, NULL, count(*) FROM (${yearly_consultation_counts})
)
${check_verdicts}
