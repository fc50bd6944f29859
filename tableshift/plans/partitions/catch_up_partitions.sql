WITH caught_up AS (
    SELECT *, false AS added FROM live_partitioned
    UNION ALL BY NAME
    SELECT *, true AS added
    FROM live_consultations ANTI JOIN live_partitioned USING (id, consultation_date)
)
SELECT id, consultation_date, patient_id, doctor_id, fee_amount, is_paid,
       ${period_label} AS period, added
FROM caught_up
WHERE year(consultation_date) > 2020
