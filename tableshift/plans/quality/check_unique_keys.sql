WITH keyed (table_name, id, natural_key) AS (
    SELECT 'patients', id, json_array(ssn) FROM patients
    UNION ALL SELECT 'live_doctors', id, json_array(rpps_number) FROM live_doctors
    UNION ALL SELECT 'live_partitioned', id, json_array(id) FROM live_partitioned
    UNION ALL
    SELECT 'consultations', id, json_array(patient_id, consultation_date, doctor_name)
    FROM consultations
    UNION ALL
    SELECT 'prescriptions', id, json_array(consultation_id, medication_name, dosage, created_at)
    FROM prescriptions
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM keyed
GROUP BY table_name, natural_key
HAVING count(*) > 1
