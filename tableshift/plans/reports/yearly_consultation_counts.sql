SELECT year(consultation_date)::INT AS consultation_year, count(*) AS row_count
FROM live_partitioned
GROUP BY ALL
