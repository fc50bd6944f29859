WITH deliveries AS (
    SELECT 'address_changes' AS feed, change_seq, op, changed_at, patient_id FROM address_changes
    UNION ALL
    SELECT 'consultation_changes', change_seq, op, changed_at, patient_id FROM consultation_changes
)
SELECT feed, date_trunc('hour', changed_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT change_seq) AS changes,
       count(DISTINCT change_seq) FILTER (op = 'INSERT') AS inserts,
       count(DISTINCT change_seq) FILTER (op = 'UPDATE') AS updates,
       count(DISTINCT change_seq) FILTER (op = 'DELETE') AS deletes,
       count(DISTINCT change_seq) FILTER (p.id IS NULL) AS unknown_patient,
       max(change_seq) AS last_seq
FROM deliveries LEFT JOIN live_patients p ON p.id = patient_id
GROUP BY ALL
