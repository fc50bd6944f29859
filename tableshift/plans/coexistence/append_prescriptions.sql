SELECT line_id,
       (SELECT coalesce(max(id), 0) FROM prescriptions)
           + row_number() OVER (ORDER BY line_id) AS id,
       consultation_id,
       unnest(from_json(cell, '{
           "medication_name": "VARCHAR", "dosage": "VARCHAR", "frequency": "VARCHAR",
           "duration_days": "INTEGER", "notes": "VARCHAR", "created_at": "TIMESTAMP"
       }'))
FROM (${screened_lines})
WHERE target_table = 'prescriptions' AND reason IS NULL
