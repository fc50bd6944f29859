SELECT * FROM (${sync_address_to_patients}) WHERE applied_seq IS NOT NULL
