WITH source AS (
    SELECT id, patient_id, doctor_id, * EXCLUDE (id, patient_id, doctor_id) FROM live_consultations
)
SELECT 'source' AS side, * FROM (FROM source EXCEPT ALL FROM live_partitioned)
UNION ALL
SELECT 'copy', * FROM (FROM live_partitioned EXCEPT ALL FROM source)
