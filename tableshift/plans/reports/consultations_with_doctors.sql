SELECT c.id, consultation_date, first_name, last_name, doctor_name
FROM live_consultations c LEFT JOIN live_doctors d ON d.id = doctor_id
