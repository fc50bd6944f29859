WITH spellings AS (
    SELECT DISTINCT doctor_name AS source_name, upper(trim(doctor_name, ' ')) AS name
    FROM consultations
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY name, source_name) AS id,
           list_filter(
               [['Jean', 'Martin'], ['Claire', 'Dubois'], ['Anne', 'Petit']],
               lambda known: contains(name, upper(known[2]))
           ) AS namesakes
    FROM spellings
)
SELECT id, printf('%011d', id) AS rpps_number,
       coalesce(
           list_filter(namesakes, lambda known: contains(name, upper(known[1])))[1][1], 'Unknown'
       ) AS first_name,
       coalesce(namesakes[1][2], name) AS last_name,
       NULL::VARCHAR AS specialty, NULL::VARCHAR AS email,
       TIMESTAMP '2026-03-15 02:30:00' AS created_at, source_name
FROM numbered
