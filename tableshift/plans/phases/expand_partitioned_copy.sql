SELECT id, patient_id, doctor_id, * EXCLUDE (id, patient_id, doctor_id), ${period_label} AS period
FROM (${expand_consultations})
WHERE year(consultation_date) > 2020
