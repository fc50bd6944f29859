SELECT * REPLACE (
    coalesce(
        (SELECT first_name || ' ' || last_name FROM live_doctors WHERE id = doctor_id), doctor_name
    ) AS doctor_name
)
FROM live_consultations
