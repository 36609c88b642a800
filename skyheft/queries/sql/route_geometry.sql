-- uses: direct_routes as routes
SELECT flight_id, great_circle_distance_adep_ades, adep_ades_elevation_ft_diff,
    flown_distance / nullif(g, 0) AS flown_distance_over_great_circle,
    CASE WHEN g > -1 THEN ln(1 + g) END AS log_great_circle_distance_adep_ades,
    g * g AS great_circle_distance_squared,
    CASE WHEN g >= 0 THEN sqrt(g) END AS great_circle_distance_sqrt,
    CASE WHEN g BETWEEN 0 AND 500 * buckets THEN least(floor(g / 500) + 1, buckets) ELSE 0 END::BIGINT
        AS great_circle_distance_bucket
FROM (SELECT *, great_circle_distance_adep_ades AS g,
    floor(quantile_cont(g, 0.999) OVER () / 500) + 1 AS buckets FROM routes)
