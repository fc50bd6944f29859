SELECT id, first_name, last_name, birth_date, coalesce(gender_new, gender) AS gender, ssn,
       ssn_encrypted, * EXCLUDE (id, first_name, last_name, birth_date, gender, gender_new, ssn,
                                 ssn_encrypted)
FROM live_patients
