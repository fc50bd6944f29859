WITH requested AS (
    SELECT id,
           (SELECT count(*) FROM live_consultations WHERE patient_id = p.id)
               + (SELECT count(*) FROM live_partitioned WHERE patient_id = p.id) AS blocking_rows,
           (SELECT count(*) FROM live_addresses WHERE patient_id = p.id) AS addresses
    FROM live_patients p
    WHERE year(updated_at) < 2020
)
SELECT id, if(blocking_rows > 0, 'refused', 'deleted') AS outcome, blocking_rows,
       if(blocking_rows > 0, 0, addresses) AS addresses_deleted
FROM requested
