SELECT *,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN target_table = 'consultations'
                AND NOT EXISTS (FROM patients p WHERE p.id = line.patient_id) THEN 'no_parent'
            WHEN target_table = 'prescriptions'
                AND NOT EXISTS (FROM consultations c WHERE c.id = line.consultation_id)
                THEN 'no_parent'
            WHEN target_table = 'patients' AND (
                (cell ->> 'ssn') IN (SELECT ssn FROM patients)
                OR line_id > min(line_id) OVER (PARTITION BY fault, cell ->> 'ssn')
            ) THEN 'duplicate_ssn'
       END AS reason
FROM (${parsed_lines}) line
