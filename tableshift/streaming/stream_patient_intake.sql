SELECT line_id, cell ->> 'last_name' AS last_name, (cell ->> 'birth_date')::DATE AS birth_date,
       (cell ->> 'created_at')::TIMESTAMP AS created_at, cell ->> 'gender' AS gender_new,
       cell ->> 'ssn' AS ssn_decrypted,
       CASE WHEN (cell ->> 'address_line1') || (cell ->> 'city') || (cell ->> 'postal_code')
                IS NOT NULL THEN 'extracted'
            WHEN coalesce(cell ->> 'address_line1', cell ->> 'city') IS NULL THEN 'none'
            ELSE 'partial' END AS address_state
FROM (${parsed_lines})
WHERE target_table = 'patients' AND fault IS NULL
