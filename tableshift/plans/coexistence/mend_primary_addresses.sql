SELECT id, patient_id, NOT a.is_primary AS is_primary
FROM live_addresses a
QUALIFY a.is_primary
    <> (row_number() OVER (PARTITION BY patient_id ORDER BY a.is_primary DESC, id DESC) = 1)
