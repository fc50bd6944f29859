WITH old_rows (table_name, id, old_row) AS (
    SELECT 'addresses', id, to_json(t) FROM live_addresses t
    UNION ALL SELECT 'consultations', id, to_json(t) FROM live_consultations t
    UNION ALL
    SELECT 'patients', id, json_array(address_line1, address_line2, city, postal_code, updated_at)
    FROM live_patients
), new_rows (table_name, id, new_row) AS (
    SELECT 'addresses', id, to_json(t) FROM (${merge_address_changes}) t
    UNION ALL SELECT 'consultations', id, to_json(t) FROM (${merge_consultation_changes}) t
    UNION ALL
    SELECT 'patients', id, json_array(address_line1, address_line2, city, postal_code, updated_at)
    FROM (${sync_address_to_patients})
)
SELECT table_name,
       count(*) FILTER (old_row IS NULL) AS inserted,
       count(*) FILTER (old_row <> new_row) AS updated,
       count(*) FILTER (new_row IS NULL) AS deleted,
       count(*) FILTER (old_row = new_row) AS unchanged,
       count(new_row) AS row_count
FROM old_rows FULL JOIN new_rows USING (table_name, id)
GROUP BY table_name
