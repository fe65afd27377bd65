SELECT site, n_days, fit.overhead_factor, fit.idle_kwh, fit.r_squared
FROM (
    SELECT site, count(*) AS n_days,
        CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN {
            'overhead_factor': regr_slope(y, x),
            'idle_kwh': regr_intercept(y, x),
            'r_squared': corr(y, x) ** 2
        } END AS fit
    FROM (SELECT site, day, sum(wh) / 1000 AS x FROM current_usage GROUP BY 1, 2)
    JOIN (SELECT site, day, sum(kwh) AS y FROM readings GROUP BY 1, 2) USING (site, day)
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY 1
)
