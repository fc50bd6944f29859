SELECT id, first_name,
       if(ssn IS NULL, 'NULL', 'PRESENT') AS ssn_v1_status,
       if(ssn_encrypted IS NULL, 'NULL', 'CHIFFRÉ') AS ssn_encrypted_status,
       length('0x' || hex(ssn_encrypted))::INT AS encrypted_length
FROM live_patients
