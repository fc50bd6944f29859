WITH source AS (
    SELECT id, patient_id, doctor_id, * EXCLUDE (id, patient_id, doctor_id) FROM live_consultations
), equal AS (
    FROM source INTERSECT FROM live_partitioned
), paired AS (
    SELECT ${period_label} AS period, s.fee_amount,
           s.id IS NOT NULL AS in_source, c.id IS NOT NULL AS in_copy, e.id IS NOT NULL AS same
    FROM source s
    FULL JOIN live_partitioned c USING (id, consultation_date)
    LEFT JOIN equal e USING (id, consultation_date)
)
SELECT period,
       count(*) FILTER (NOT in_copy) AS inserted,
       count(*) FILTER (in_source AND in_copy AND NOT same) AS updated,
       count(*) FILTER (NOT in_source) AS deleted,
       count(*) FILTER (same) AS unchanged,
       count(*) FILTER (in_source) AS row_count,
       coalesce(sum(fee_amount), 0)::DECIMAL(20, 2) AS fee_total
FROM (${declared_periods}) LEFT JOIN paired USING (period)
GROUP BY period
