SELECT (row_number() OVER (ORDER BY consultation_date DESC, id))::INT AS ordinal,
       id, patient_id, consultation_date, doctor_name
FROM live_partitioned
QUALIFY ordinal <= 10
