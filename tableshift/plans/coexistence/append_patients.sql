SELECT line_id,
       (SELECT coalesce(max(id), 0) FROM patients) + row_number() OVER (ORDER BY line_id) AS id,
       unnest(from_json(cell, '{
           "first_name": "VARCHAR", "last_name": "VARCHAR", "birth_date": "DATE",
           "gender": "VARCHAR", "ssn": "VARCHAR", "phone": "VARCHAR", "email": "VARCHAR",
           "address_line1": "VARCHAR", "address_line2": "VARCHAR", "city": "VARCHAR",
           "postal_code": "VARCHAR", "created_at": "TIMESTAMP", "updated_at": "TIMESTAMP"
       }'))
FROM (${screened_lines})
WHERE target_table = 'patients' AND reason IS NULL
