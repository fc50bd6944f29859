SELECT c.id, doctor_id, doctor_name, last_name,
       CASE WHEN d.id IS NULL THEN 'unknown_doctor'
            WHEN doctor_name IS NULL THEN 'no_name'
            WHEN trim(last_name, ' ') = ''
                OR NOT contains(upper(trim(doctor_name, ' ')), upper(trim(last_name, ' ')))
                THEN 'surname_absent' END AS problem
FROM live_consultations c LEFT JOIN live_doctors d ON d.id = c.doctor_id
WHERE doctor_id IS NOT NULL AND problem IS NOT NULL
