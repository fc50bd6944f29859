WITH counted (table_name, row_count, highest) AS (
    SELECT 'patients', count(*), max(id) FROM patients
    UNION ALL SELECT 'consultations', count(*), max(id) FROM consultations
    UNION ALL SELECT 'prescriptions', count(*), max(id) FROM prescriptions
    UNION ALL SELECT 'live_patients', count(*), max(id) FROM live_patients
    UNION ALL SELECT 'live_addresses', count(*), max(id) FROM live_addresses
    UNION ALL SELECT 'live_doctors', count(*), max(id) FROM live_doctors
    UNION ALL SELECT 'live_consultations', count(*), max(id) FROM live_consultations
    UNION ALL SELECT 'live_partitioned', count(*), max(id) FROM live_partitioned
)
SELECT table_name, row_count, coalesce(highest, 0) AS max_id, max_id + 1 AS next_id FROM counted
