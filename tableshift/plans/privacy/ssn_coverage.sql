SELECT count(*) AS total_patients, count(ssn) AS patients_with_ssn,
       count(ssn_encrypted) AS patients_with_encrypted_ssn
FROM live_patients
