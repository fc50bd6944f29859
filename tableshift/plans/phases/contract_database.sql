WITH final_patients AS (
    SELECT id, first_name, last_name, birth_date, ssn, phone, email, created_at, updated_at,
           coalesce(gender_new, if(gender IN ('M', 'F'), gender, 'U')) AS gender,
           coalesce(ssn_encrypted, encode(ssn)) AS ssn_encrypted
    FROM live_patients
), counted (table_name, counts) AS (
    SELECT 'patients', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM final_patients) t
    UNION ALL
    SELECT 'consultations', to_json(t)
    FROM (SELECT count(COLUMNS(* EXCLUDE (doctor_name))) FROM live_consultations) t
    UNION ALL SELECT 'addresses', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM live_addresses) t
    UNION ALL SELECT 'doctors', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM live_doctors) t
    UNION ALL
    SELECT 'consultations_partitioned', to_json(t)
    FROM (SELECT count(COLUMNS(*)) FROM live_partitioned) t
)
${column_listing}
