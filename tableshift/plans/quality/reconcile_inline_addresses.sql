WITH newest AS (
    SELECT DISTINCT ON (patient_id) * FROM live_addresses WHERE is_primary ORDER BY id DESC
)
SELECT p.id AS patient_id, a.id AS address_id,
       CASE WHEN a.id IS NULL THEN 'no_primary'
            WHEN coalesce(address_line1, address_line2, p.city, p.postal_code) IS NULL
                THEN 'no_inline'
            ELSE 'different' END AS problem,
       concat_ws(
           ',',
           if(address_line1 IS DISTINCT FROM line1, 'address_line1', NULL),
           if(address_line2 IS DISTINCT FROM line2, 'address_line2', NULL),
           if(p.city IS DISTINCT FROM a.city, 'city', NULL),
           if(p.postal_code IS DISTINCT FROM a.postal_code, 'postal_code', NULL)
       ) AS differing_columns
FROM live_patients p LEFT JOIN newest a ON a.patient_id = p.id
WHERE differing_columns <> ''
