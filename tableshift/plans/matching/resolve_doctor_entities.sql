WITH spellings AS (
    ${name_keys}
), owners AS (
    SELECT word, count(DISTINCT name_key) AS people, min(name_key) AS owner_key
    FROM (SELECT name_key, unnest(words) AS word FROM spellings WHERE len(words) > 1)
    GROUP BY word
)
SELECT doctor_name, if(people = 1, owner_key, nullif(name_key, '')) AS person_key,
       CASE WHEN len(words) = 0 THEN 'blank'
            WHEN len(words) > 1 THEN 'full'
            WHEN people = 1 THEN 'attached'
            WHEN people > 1 THEN 'ambiguous'
            ELSE 'alone' END AS resolution,
       uses AS consultation_count
FROM spellings LEFT JOIN owners ON word = name_key
