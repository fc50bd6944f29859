CASE WHEN year(consultation_date) > 2025 THEN 'future'
     WHEN year(consultation_date) > 2020 THEN year(consultation_date)::VARCHAR END
