WITH cells AS (
    SELECT id, column_name, old_row ->> column_name AS source, new_row ->> column_name AS copied
    FROM (
        SELECT s.id, to_json(s) AS old_row, to_json(c) AS new_row,
               unnest(json_keys(to_json(c))) AS column_name
        FROM live_consultations s JOIN live_partitioned c USING (id, consultation_date)
    )
)
SELECT column_name, count(id) AS pairs,
       count(copied) FILTER (source IS NULL) AS null_in_source,
       count(source) FILTER (copied IS NULL) AS null_in_copy,
       count(*) FILTER (source <> copied) AS different,
       min(id) FILTER (source IS DISTINCT FROM copied) AS first_id
FROM (SELECT column_name FROM (DESCRIBE live_partitioned)) LEFT JOIN cells USING (column_name)
WHERE column_name NOT IN ('id', 'consultation_date')
GROUP BY column_name
