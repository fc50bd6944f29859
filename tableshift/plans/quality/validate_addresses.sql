WITH checks (check_name, severity, at_least, at_most, observed) AS (
    SELECT 'required_columns', 'error', 8, 8, count(*)
    FROM (DESCRIBE live_addresses)
    WHERE column_name IN ('id', 'patient_id', 'address_type', 'line1', 'city', 'postal_code',
                          'country', 'is_primary')
    UNION ALL
    SELECT 'bad_types', 'error', 0, 0, count(*)
    FROM live_addresses WHERE address_type NOT IN ('HOME', 'WORK', 'BILLING')
    UNION ALL SELECT 'address_rows', 'error', 1, NULL, count(*) FROM live_addresses
    UNION ALL SELECT 'primary_faults', 'warning', 0, 0, count(*) FROM (${check_one_primary_address})
    UNION ALL SELECT 'view_rows', 'error', 1, NULL, count(*) FROM (${patients_v1_view})
)
${check_verdicts}
