SELECT score_type, n_points, fit.slope, fit.intercept, fit.r_squared
FROM (
    SELECT score_type, count(*) AS n_points,
        CASE WHEN count(DISTINCT params_b) > 1 AND count(DISTINCT score) > 1 THEN {
            'slope': regr_slope(ln(score), ln(params_b)),
            'intercept': regr_intercept(ln(score), ln(params_b)),
            'r_squared': corr(ln(score), ln(params_b)) ** 2
        } END AS fit
    FROM snapshot JOIN model_cards USING (model)
    WHERE usable AND isfinite(params_b) AND params_b > 0
    GROUP BY 1
)
