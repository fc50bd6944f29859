SELECT * FROM live_partitioned WHERE year(consultation_date) > 2020
