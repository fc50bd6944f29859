SELECT *, row_number() OVER (ORDER BY consultation_count DESC, id) AS ordinal
FROM (
    SELECT id, last_name,
           (SELECT count(*) FROM live_consultations WHERE doctor_id = d.id) AS consultation_count
    FROM live_doctors d
)
