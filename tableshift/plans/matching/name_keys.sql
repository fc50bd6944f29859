SELECT doctor_name, count(*) AS uses,
       list_sort(list_distinct(list_filter(
           regexp_extract_all(upper(doctor_name), '\p{L}{2,}'),
           lambda word: word NOT IN ('DR', 'DOCTEUR', 'PR')
       ))) AS words,
       array_to_string(words, ' ') AS name_key
FROM consultations
GROUP BY doctor_name
