WITH names AS (
    SELECT (row_number() OVER () - 1)::INT AS position, column_name, column_type
    FROM (DESCRIBE usage_log)
),
tallies AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM usage_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY 1, 2
)
SELECT position, column_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    count(value) AS n_distinct,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM names LEFT JOIN tallies USING (column_name)
GROUP BY 1, 2
