SELECT *, ${period_label} AS period
FROM live_partitioned
WHERE doctor_id = 1 AND period IS NOT NULL
