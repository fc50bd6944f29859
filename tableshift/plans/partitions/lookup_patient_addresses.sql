SELECT * FROM live_addresses WHERE patient_id = 1
