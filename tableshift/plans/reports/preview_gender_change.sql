SELECT id, first_name, last_name, gender, gender_new FROM live_patients ORDER BY id LIMIT 10
