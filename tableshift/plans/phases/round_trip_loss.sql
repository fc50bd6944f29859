WITH returned_patients AS (
    SELECT p.* REPLACE (
        if(gender IN ('M', 'F'), gender, NULL) AS gender, a.line1 AS address_line1,
        a.line2 AS address_line2, a.city AS city, a.postal_code AS postal_code
    )
    FROM patients p LEFT JOIN (${expand_addresses}) a ON a.patient_id = p.id
), returned_consultations AS (
    SELECT c.* REPLACE ('Dr ' || d.first_name || ' ' || d.last_name AS doctor_name)
    FROM (${expand_consultations}) c LEFT JOIN (${expand_doctors}) d ON d.id = c.doctor_id
), pairs (table_name, old_row, new_row) AS (
    SELECT 'patients', to_json(b), to_json(a)
    FROM patients b JOIN returned_patients a ON a.id = b.id
    UNION ALL
    SELECT 'consultations', to_json(b), to_json(a)
    FROM consultations b JOIN returned_consultations a ON a.id = b.id
), cells AS (
    SELECT table_name, column_name,
           old_row ->> column_name AS old_value, new_row ->> column_name AS new_value
    FROM (SELECT *, unnest(json_keys(old_row)) AS column_name FROM pairs)
)
SELECT table_name, column_name, count(*) AS row_count,
       count(old_value) FILTER (new_value IS NULL) AS lost,
       count(new_value) FILTER (new_value IS DISTINCT FROM old_value) AS altered
FROM cells
GROUP BY ALL
