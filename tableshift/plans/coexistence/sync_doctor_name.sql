SELECT change_seq, consultation_id, doctor_id, doctor_name, doctor_name IS NOT NULL AS has_name
FROM (${named_writes})
