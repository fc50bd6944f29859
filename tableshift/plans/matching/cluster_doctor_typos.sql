WITH RECURSIVE spellings AS (
    FROM (${name_keys}) WHERE len(words) > 1
), distinct_keys AS (
    SELECT DISTINCT name_key, length(name_key) AS size FROM spellings
), neighbours AS (
    -- levenshtein counts bytes, so it only narrows down the pairs for the test by character.
    SELECT a.name_key AS one, b.name_key AS other
    FROM distinct_keys a JOIN distinct_keys b
      ON a.size - b.size IN (0, 1) AND levenshtein(a.name_key, b.name_key) <= 4
    WHERE list_bool_or(list_transform(
        range(a.size),
        lambda kept: left(a.name_key, kept) = left(b.name_key, kept)
            AND right(a.name_key, a.size - kept - 1) = right(b.name_key, a.size - kept - 1)
    ))
), edges AS (
    SELECT one, other FROM neighbours UNION SELECT other, one FROM neighbours
), reachable (name_key, reached) AS (
    SELECT name_key, name_key FROM distinct_keys
    UNION
    SELECT name_key, other FROM reachable JOIN edges ON one = reached
), clusters AS (
    SELECT name_key, min(reached) AS cluster_key FROM reachable GROUP BY name_key
)
SELECT doctor_name, name_key, cluster_key,
       count(DISTINCT name_key) OVER (PARTITION BY cluster_key) AS cluster_keys,
       (sum(uses) OVER (PARTITION BY cluster_key))::BIGINT AS cluster_consultations
FROM spellings JOIN clusters USING (name_key)
