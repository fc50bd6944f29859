SELECT id, if(gender IN ('M', 'F'), gender, 'U') AS gender,
       if(address_line1 || postal_code IS NULL, NULL, city) AS city,
       (SELECT count(*) FROM consultations c WHERE c.patient_id = p.id) AS consultation_count,
       (SELECT count(*) FROM consultations c
        WHERE c.patient_id = p.id AND year(consultation_date) > 2020) AS partitioned_count,
       (SELECT count(*) FROM consultations c JOIN prescriptions r ON r.consultation_id = c.id
        WHERE c.patient_id = p.id) AS prescription_count
FROM patients p
