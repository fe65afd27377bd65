SELECT month, team,
    (row_number() OVER (
        PARTITION BY month, team ORDER BY round(ln(wh), 11) DESC, user_id
    ))::INT AS place,
    user_id, requests, wh,
    wh / sum(wh) OVER (PARTITION BY month, team) AS team_share
FROM (
    SELECT month, team, user_id, sum(requests)::BIGINT AS requests, sum(wh) AS wh
    FROM current_usage
    WHERE month IS NOT NULL AND team IS NOT NULL AND user_id IS NOT NULL AND wh > 0
    GROUP BY ALL
)
QUALIFY place <= 5
