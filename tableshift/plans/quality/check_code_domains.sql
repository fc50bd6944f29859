WITH offenders (table_name, column_name, bad_value, id) AS (
    SELECT 'patients', 'gender', gender, id FROM patients WHERE gender NOT IN ('M', 'F')
    UNION ALL
    SELECT 'live_patients', 'gender', gender, id FROM live_patients WHERE gender NOT IN ('M', 'F')
    UNION ALL
    SELECT 'live_patients', 'gender_new', gender_new, id
    FROM live_patients WHERE gender_new NOT IN ('M', 'F', 'NB', 'U')
    UNION ALL
    SELECT 'live_addresses', 'address_type', address_type, id
    FROM live_addresses WHERE address_type NOT IN ('HOME', 'WORK', 'BILLING')
)
SELECT table_name, column_name, bad_value, count(*) AS violations, min(id) AS first_id
FROM offenders
GROUP BY ALL
