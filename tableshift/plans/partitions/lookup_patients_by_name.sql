SELECT 'full_name' AS search_name, * FROM patients
WHERE last_name = 'De Passage' AND first_name = 'Patient'
UNION ALL
SELECT 'surname_range', * FROM patients WHERE starts_with(last_name, 'D')
