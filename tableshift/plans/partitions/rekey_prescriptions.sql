SELECT p.id, p.consultation_id, c.patient_id, c.consultation_date, ${period_label} AS period,
       CASE WHEN c.id IS NULL THEN 'orphan'
            WHEN year(consultation_date) < 2021 THEN 'no_partition'
            ELSE 'moved' END AS outcome
FROM prescriptions p LEFT JOIN consultations c ON c.id = p.consultation_id
