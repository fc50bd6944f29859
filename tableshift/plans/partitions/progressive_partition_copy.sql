SELECT period,
       if(period <= '2023', 1, 2) AS run_number,
       count(id) AS row_count,
       (sum(count(id)) OVER (ORDER BY period))::BIGINT AS rows_so_far,
       min(id) AS min_id,
       max(id) AS max_id,
       coalesce(sum(fee_amount), 0)::DECIMAL(20, 2) AS fee_total
FROM (${declared_periods})
LEFT JOIN (SELECT *, ${period_label} AS period FROM consultations) USING (period)
GROUP BY period
