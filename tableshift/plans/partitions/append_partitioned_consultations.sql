SELECT change_seq,
       (
           SELECT coalesce(max(id), 0)
           FROM (SELECT id FROM live_consultations UNION ALL SELECT id FROM live_partitioned)
       ) + row_number() OVER (ORDER BY change_seq) AS id,
       * EXCLUDE (change_seq, op, changed_at, consultation_id),
       ${period_label} AS period
FROM (SELECT DISTINCT * FROM consultation_changes WHERE op = 'INSERT')
WHERE fee_amount IS NOT NULL AND is_paid IS NOT NULL AND created_at IS NOT NULL
  AND coalesce(length(rtrim(doctor_name, ' ')), 0) <= 200
  AND length(rtrim(consultation_type, ' ')) <= 50
  AND length(rtrim(fee_currency, ' ')) <= 3
  AND year(consultation_date) > 2020
  AND patient_id IN (SELECT id FROM live_patients)
  AND (doctor_id IS NULL OR doctor_id IN (SELECT id FROM live_doctors))
