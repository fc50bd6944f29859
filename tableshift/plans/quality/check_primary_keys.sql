WITH counted (table_name, row_count, keyed_rows, distinct_keys) AS (
    SELECT 'patients', count(*), count(id), count(DISTINCT id) FROM patients
    UNION ALL SELECT 'consultations', count(*), count(id), count(DISTINCT id) FROM consultations
    UNION ALL SELECT 'prescriptions', count(*), count(id), count(DISTINCT id) FROM prescriptions
    UNION ALL SELECT 'live_patients', count(*), count(id), count(DISTINCT id) FROM live_patients
    UNION ALL SELECT 'live_addresses', count(*), count(id), count(DISTINCT id) FROM live_addresses
    UNION ALL SELECT 'live_doctors', count(*), count(id), count(DISTINCT id) FROM live_doctors
    UNION ALL
    SELECT 'live_consultations', count(*), count(id), count(DISTINCT id) FROM live_consultations
    UNION ALL
    SELECT 'live_partitioned', count(*), count(both_parts), count(DISTINCT both_parts)
    FROM (SELECT id || ' ' || consultation_date AS both_parts FROM live_partitioned)
)
SELECT table_name, row_count, row_count - keyed_rows AS null_keys,
       keyed_rows - distinct_keys AS surplus_rows, row_count = distinct_keys AS passed
FROM counted
