SELECT DISTINCT * REPLACE (
    if(
        doctor_id IS NULL,
        doctor_name,
        (SELECT 'Dr ' || first_name || ' ' || last_name FROM live_doctors WHERE id = doctor_id)
    ) AS doctor_name
)
FROM consultation_changes
WHERE op <> 'DELETE'
