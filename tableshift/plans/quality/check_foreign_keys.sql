WITH orphans (table_name, column_name, missing_id, id) AS (
    SELECT 'consultations', 'patient_id', patient_id, id
    FROM consultations WHERE patient_id NOT IN (SELECT id FROM patients)
    UNION ALL
    SELECT 'prescriptions', 'consultation_id', consultation_id, id
    FROM prescriptions WHERE consultation_id NOT IN (SELECT id FROM consultations)
    UNION ALL
    SELECT 'live_addresses', 'patient_id', patient_id, id
    FROM live_addresses WHERE patient_id NOT IN (SELECT id FROM live_patients)
    UNION ALL
    SELECT 'live_consultations', 'patient_id', patient_id, id
    FROM live_consultations WHERE patient_id NOT IN (SELECT id FROM live_patients)
    UNION ALL
    SELECT 'live_partitioned', 'patient_id', patient_id, id
    FROM live_partitioned WHERE patient_id NOT IN (SELECT id FROM live_patients)
    UNION ALL
    SELECT 'live_consultations', 'doctor_id', doctor_id, id
    FROM live_consultations WHERE doctor_id NOT IN (SELECT id FROM live_doctors)
    UNION ALL
    SELECT 'live_partitioned', 'doctor_id', doctor_id, id
    FROM live_partitioned WHERE doctor_id NOT IN (SELECT id FROM live_doctors)
)
SELECT table_name, column_name, missing_id, count(*) AS violations, min(id) AS first_id
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
