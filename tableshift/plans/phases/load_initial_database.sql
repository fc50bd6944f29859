WITH sound_patients AS (
    ${loadable_patients}
), sound_consultations AS (
    SELECT id
    FROM consultations
    WHERE patient_id IN (FROM sound_patients)
      AND id NOT IN (SELECT id FROM (${check_type_bounds}) WHERE table_name = 'consultations')
), sound_prescriptions AS (
    SELECT id
    FROM prescriptions
    WHERE consultation_id IN (FROM sound_consultations)
      AND id NOT IN (SELECT id FROM (${check_type_bounds}) WHERE table_name = 'prescriptions')
), counted (table_name, rows_read, rows_loaded, last_id) AS (
    SELECT 'patients', (SELECT count(*) FROM patients), count(*), max(id) FROM sound_patients
    UNION ALL
    SELECT 'consultations', (SELECT count(*) FROM consultations), count(*), max(id)
    FROM sound_consultations
    UNION ALL
    SELECT 'prescriptions', (SELECT count(*) FROM prescriptions), count(*), max(id)
    FROM sound_prescriptions
)
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_rejected,
       coalesce(last_id, 0) + 1 AS next_id
FROM counted
