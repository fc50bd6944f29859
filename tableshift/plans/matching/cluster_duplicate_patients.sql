WITH RECURSIVE cleaned AS (
    SELECT id, birth_date, regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone, lower(trim(email, ' ')) AS email
    FROM patients
), ties (one, other) AS (
    SELECT a.id, b.id FROM cleaned a JOIN cleaned b USING (ssn) WHERE trim(ssn, '0') <> ''
    UNION
    SELECT a.id, b.id
    FROM cleaned a JOIN cleaned b USING (birth_date, phone) WHERE trim(phone, '0') <> ''
    UNION
    SELECT a.id, b.id FROM cleaned a JOIN cleaned b USING (birth_date, email) WHERE email <> ''
), reachable (id, reached) AS (
    SELECT id, id FROM patients
    UNION
    SELECT id, other FROM reachable JOIN ties ON one = reached
)
SELECT id, min(reached) AS cluster_id, count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reachable
GROUP BY id
