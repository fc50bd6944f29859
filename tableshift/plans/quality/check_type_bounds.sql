WITH limits (table_name, column_name, max_length) AS (
    VALUES
        ('patients', 'first_name', 100), ('patients', 'last_name', 100), ('patients', 'gender', 1),
        ('patients', 'ssn', 15), ('patients', 'phone', 20), ('patients', 'email', 255),
        ('patients', 'address_line1', 255), ('patients', 'address_line2', 255),
        ('patients', 'city', 100), ('patients', 'postal_code', 10),
        ('consultations', 'doctor_name', 200), ('consultations', 'consultation_type', 50),
        ('consultations', 'fee_currency', 3), ('prescriptions', 'medication_name', 255),
        ('prescriptions', 'dosage', 100), ('prescriptions', 'frequency', 100)
), contents (table_name, id, content) AS (
    SELECT 'patients', id, to_json(t) FROM patients t
    UNION ALL SELECT 'consultations', id, to_json(t) FROM consultations t
    UNION ALL SELECT 'prescriptions', id, to_json(t) FROM prescriptions t
)
SELECT table_name, column_name, id,
       length(rtrim(content ->> column_name, ' '))::INT AS actual_length, max_length
FROM contents JOIN limits USING (table_name)
WHERE actual_length > max_length
