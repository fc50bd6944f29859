SELECT line_id,
       (SELECT coalesce(max(id), 0) FROM consultations)
           + row_number() OVER (ORDER BY line_id) AS id,
       patient_id,
       unnest(from_json(cell, '{
           "doctor_name": "VARCHAR", "consultation_date": "TIMESTAMP", "symptoms": "VARCHAR",
           "diagnosis": "VARCHAR", "notes": "VARCHAR", "consultation_type": "VARCHAR",
           "fee_amount": "DECIMAL(10, 2)", "fee_currency": "VARCHAR", "is_paid": "BOOLEAN",
           "created_at": "TIMESTAMP"
       }'))
FROM (${screened_lines})
WHERE target_table = 'consultations' AND reason IS NULL
