WITH fields (target_table, field, kind, max_length, required, fallback) AS (
    VALUES
        ('patients', 'first_name', 'text', 100, true, NULL),
        ('patients', 'last_name', 'text', 100, true, NULL),
        ('patients', 'birth_date', 'date', NULL, true, NULL),
        ('patients', 'gender', 'text', 1, true, NULL),
        ('patients', 'ssn', 'text', 15, true, NULL),
        ('patients', 'phone', 'text', 20, false, NULL),
        ('patients', 'email', 'text', 255, false, NULL),
        ('patients', 'address_line1', 'text', 255, false, NULL),
        ('patients', 'address_line2', 'text', 255, false, NULL),
        ('patients', 'city', 'text', 100, false, NULL),
        ('patients', 'postal_code', 'text', 10, false, NULL),
        ('patients', 'created_at', 'time', NULL, true, '2026-03-15 02:30:00'),
        ('patients', 'updated_at', 'time', NULL, true, '2026-03-15 02:30:00'),
        ('consultations', 'doctor_name', 'text', 200, true, NULL),
        ('consultations', 'consultation_date', 'time', NULL, true, NULL),
        ('consultations', 'symptoms', 'text', NULL, false, NULL),
        ('consultations', 'diagnosis', 'text', NULL, false, NULL),
        ('consultations', 'notes', 'text', NULL, false, NULL),
        ('consultations', 'consultation_type', 'text', 50, true, NULL),
        ('consultations', 'fee_amount', 'money', NULL, true, NULL),
        ('consultations', 'fee_currency', 'text', 3, true, 'EUR'),
        ('consultations', 'is_paid', 'flag', NULL, true, 'false'),
        ('consultations', 'created_at', 'time', NULL, true, '2026-03-15 02:30:00'),
        ('prescriptions', 'medication_name', 'text', 255, true, NULL),
        ('prescriptions', 'dosage', 'text', 100, true, NULL),
        ('prescriptions', 'frequency', 'text', 100, true, NULL),
        ('prescriptions', 'duration_days', 'whole', NULL, true, NULL),
        ('prescriptions', 'notes', 'text', NULL, false, NULL),
        ('prescriptions', 'created_at', 'time', NULL, true, '2026-03-15 02:30:00')
), lines AS (
    SELECT DISTINCT *, if(json_valid(payload), payload, 'null') AS document FROM intake_lines
), cells AS (
    SELECT *, json_type(document, '/' || field) AS given,
           if(given IS NULL, fallback, document ->> ('/' || field)) AS content,
           CASE kind
               WHEN 'flag' THEN given = 'BOOLEAN'
               WHEN 'whole' THEN given LIKE '%BIGINT' AND try_cast(content AS INT) IS NOT NULL
               WHEN 'text' THEN given = 'VARCHAR'
               WHEN 'date' THEN given = 'VARCHAR' AND length(content) = 10
                   AND try_cast(content AS DATE)::VARCHAR = content
               WHEN 'time' THEN given = 'VARCHAR' AND length(content) = 19
                   AND try_cast(content AS TIMESTAMP)::VARCHAR = content
               WHEN 'money' THEN given = 'VARCHAR' AND regexp_full_match(content, '-?\d+(\.\d+)?')
                   AND abs(try_cast(content AS DECIMAL(30, 2))) < 100000000
           END AS readable
    FROM lines LEFT JOIN fields USING (target_table)
)
SELECT line_id, target_table, patient_id, consultation_id,
       json_group_object(coalesce(field, ''), content) AS cell,
       CASE WHEN count(field) = 0 THEN 'unknown_table'
            WHEN bool_or(json_type(document) <> 'OBJECT') THEN 'malformed'
            WHEN bool_or(given <> 'NULL' AND readable IS NOT TRUE) THEN 'bad_value'
            WHEN bool_or(required AND content IS NULL) THEN 'missing_value'
            WHEN bool_or(length(rtrim(content, ' ')) > max_length) THEN 'too_long'
            WHEN bool_or(field = 'gender' AND content NOT IN ('M', 'F')) THEN 'bad_code'
       END AS fault
FROM cells
GROUP BY line_id, target_table, patient_id, consultation_id
