WITH accepted AS (
    SELECT * FROM consultation_changes WHERE op = 'DELETE'
    UNION ALL
    SELECT * FROM (${named_writes})
    WHERE COLUMNS(* EXCLUDE (doctor_id, symptoms, diagnosis, notes)) IS NOT NULL
)
SELECT * FROM live_consultations WHERE id NOT IN (SELECT consultation_id FROM accepted)
UNION ALL BY NAME
SELECT consultation_id AS id, * EXCLUDE (change_seq, op, changed_at, consultation_id)
FROM (SELECT DISTINCT ON (consultation_id) * FROM accepted ORDER BY change_seq DESC)
WHERE op <> 'DELETE'
