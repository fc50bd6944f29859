WITH counted (table_name, counts) AS (
    SELECT 'patients', to_json(t)
    FROM (SELECT count(COLUMNS(* EXCLUDE (gender_new, ssn_encrypted))) FROM live_patients) t
    UNION ALL
    SELECT 'consultations', to_json(t)
    FROM (SELECT count(COLUMNS(* EXCLUDE (doctor_id))) FROM live_consultations) t
)
${column_listing}
