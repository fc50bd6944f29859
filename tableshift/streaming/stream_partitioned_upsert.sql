WITH deciding AS (
    SELECT DISTINCT ON (consultation_id) *
    FROM consultation_changes
    WHERE op = 'DELETE' OR year(consultation_date) > 2020
    ORDER BY change_seq DESC
)
SELECT *, ${period_label} AS period
FROM (
    SELECT * FROM live_partitioned
    WHERE year(consultation_date) > 2020 AND id NOT IN (SELECT consultation_id FROM deciding)
    UNION ALL
    SELECT * EXCLUDE (change_seq, op, changed_at) FROM deciding WHERE op <> 'DELETE'
)
