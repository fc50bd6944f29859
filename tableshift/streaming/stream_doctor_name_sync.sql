SELECT change_seq, consultation_id, patient_id, doctor_id, doctor_name, consultation_date
FROM (${named_writes})
WHERE doctor_name IS NOT NULL
