WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_place FROM repeated)
    GROUP BY doc_id
), stutters AS (
    SELECT doc_id, count(*) AS n FROM windows WHERE five[1] = five[2] GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*%&|<>$]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        coalesce(stutters.n, 0) AS n_stutters,
        len(lines) AS n_lines,
        length(regexp_replace(body, '\PL+', '', 'g')) AS letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS capitals
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN stutters USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= n_lines AND 10 * n_stutters <= 4 * n_words
        AND 10 * n_symbols <= 2 * n_words AND word_chars BETWEEN 2 * n_words AND 20 * n_words
        AND 10 * letters >= 4 * word_chars AND 10 * capitals <= 6 * letters AS kept
FROM measured
