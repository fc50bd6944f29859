SELECT p.* REPLACE (coalesce(survivor_id, p.doctor_id) AS doctor_id),
       ${period_label} AS period,
       p.doctor_id AS old_doctor_id
FROM live_partitioned p LEFT JOIN (${merge_duplicate_doctors}) m ON m.id = p.doctor_id
WHERE year(consultation_date) > 2020
