SELECT count(*) AS total_consultations, min(consultation_date) AS earliest_date,
       max(consultation_date) AS latest_date, count(DISTINCT patient_id) AS unique_patients
FROM live_partitioned
