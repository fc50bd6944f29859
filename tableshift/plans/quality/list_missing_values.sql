WITH required (table_name, id, content) AS (
    SELECT 'live_patients', id, to_json(t) FROM (
        SELECT * EXCLUDE (phone, email, address_line1, address_line2, city, postal_code,
                          gender_new, ssn_encrypted)
        FROM live_patients
    ) t
    UNION ALL
    SELECT 'live_addresses', id, to_json(t) FROM (SELECT * EXCLUDE (line2) FROM live_addresses) t
    UNION ALL
    SELECT 'live_doctors', id, to_json(t)
    FROM (SELECT * EXCLUDE (specialty, email) FROM live_doctors) t
    UNION ALL
    SELECT 'live_consultations', id, to_json(t)
    FROM (SELECT * EXCLUDE (symptoms, diagnosis, notes, doctor_id) FROM live_consultations) t
)
SELECT table_name, column_name, id
FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM required)
WHERE (content ->> column_name) IS NULL
