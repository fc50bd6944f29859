WITH old AS (
    SELECT id, patient_id, doctor_id, * EXCLUDE (id, patient_id, doctor_id) FROM live_consultations
), final AS (
    SELECT *, 'same' AS outcome FROM (FROM live_partitioned INTERSECT FROM old)
    UNION ALL
    SELECT *, if(id IN (SELECT id FROM old), 'differs', 'copy_only')
    FROM (FROM live_partitioned EXCEPT FROM old)
    UNION ALL
    SELECT *, 'carried' FROM old ANTI JOIN live_partitioned USING (id)
)
SELECT * EXCLUDE outcome, coalesce(${period_label}, 'archive') AS period, outcome FROM final
