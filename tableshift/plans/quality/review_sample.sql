WITH drawn AS (
    SELECT id, ${period_label} AS period, consultation_date, doctor_name, fee_amount
    FROM live_consultations
    WHERE year(consultation_date) > 2020
    QUALIFY row_number() OVER (PARTITION BY period ORDER BY sha256(id::VARCHAR)) <= 15
)
SELECT drawn.*, c.id IS NOT NULL AS in_copy, c.doctor_name AS copy_doctor_name,
       c.fee_amount AS copy_fee_amount
FROM drawn LEFT JOIN live_partitioned c USING (id, consultation_date)
