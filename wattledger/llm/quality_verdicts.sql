WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, len(words) AS n_words, lower(array_to_string(words, ' ')) AS normal
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
        FROM (SELECT doc_id, host, md5(text) AS digest, unnest(string_split(text, chr(10))) AS line
              FROM texts)
    )
    WHERE len(words) > 0
), hosts AS (
    SELECT host, count(DISTINCT digest) AS n_documents FROM lines GROUP BY host
), boilerplate AS (
    SELECT host, normal, min(doc_id) AS first_doc_id,
        100 * count(DISTINCT digest) > n_documents AS is_host_wide
    FROM lines JOIN hosts USING (host)
    GROUP BY host, normal, n_documents
    HAVING count(DISTINCT digest) > 3 AND (is_host_wide OR count(DISTINCT digest) > 9)
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(removed) AS n_removed_lines, sum(n_words) FILTER (removed) AS n_removed_words
    FROM (
        SELECT *, CASE WHEN is_host_wide OR doc_id <> first_doc_id THEN true END AS removed
        FROM lines LEFT JOIN boilerplate USING (host, normal)
    )
    GROUP BY doc_id
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    )
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= 10 AND 100 * n_removed_words <= 80 * n_words
        AS kept,
    n_removed_lines, n_removed_words
FROM measures
