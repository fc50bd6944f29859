SELECT *, if(year(consultation_date) > 2026, 'future', year(consultation_date)::VARCHAR) AS period
FROM live_partitioned
WHERE year(consultation_date) > 2020
