SELECT * EXCLUDE (doctor_name) FROM live_consultations
