WITH required AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name = 'live_patients' AND column_name NOT IN (
            'phone', 'email', 'address_line1', 'address_line2', 'city', 'postal_code',
            'gender_new', 'ssn_encrypted')
       OR table_name = 'live_addresses' AND column_name <> 'line2'
       OR table_name = 'live_doctors' AND column_name NOT IN ('specialty', 'email')
       OR table_name = 'live_consultations'
          AND column_name NOT IN ('symptoms', 'diagnosis', 'notes', 'doctor_id')
)
SELECT table_name, column_name, count(id) AS violations, min(id) AS first_id,
       count(id) = 0 AS passed
FROM required LEFT JOIN (${list_missing_values}) USING (table_name, column_name)
GROUP BY table_name, column_name
