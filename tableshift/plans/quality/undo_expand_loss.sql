SELECT 'address' AS kind, a.id, a.patient_id
FROM live_addresses a ANTI JOIN live_patients p
  ON p.id = a.patient_id
 AND json_array(line1, line2, a.city, a.postal_code)
     = json_array(address_line1, address_line2, p.city, p.postal_code)
UNION ALL
SELECT 'gender', id, id FROM live_patients WHERE gender_new <> if(gender IN ('M', 'F'), gender, 'U')
UNION ALL
SELECT 'consultation', id, min(patient_id)
FROM live_partitioned ANTI JOIN live_consultations USING (id)
GROUP BY id
