WITH lines AS (
    SELECT *, len(words) AS n_words, lower(array_to_string(words, ' ')) AS normal
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
        FROM (
            SELECT doc_id, coalesce(source, '') AS site, unnest(parts) AS line,
                generate_subscripts(parts, 1) AS place
            FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
        )
    )
), widespread AS (
    SELECT normal, true AS removed
    FROM lines
    WHERE n_words > 0
    GROUP BY normal
    HAVING count(DISTINCT site) >= 10
), cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text,
        count(removed) AS n_removed_lines, sum(n_words) FILTER (removed) AS n_removed_words
    FROM lines LEFT JOIN widespread USING (normal)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines,
    coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
FROM documents LEFT JOIN cleaned USING (doc_id)
