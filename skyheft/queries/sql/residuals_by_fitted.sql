-- uses: line_residuals
WITH binned AS (
    SELECT prediction, residual,
        CASE WHEN prediction IS NOT NULL THEN least(10, greatest(1, ceil(
            10 * (prediction - min(prediction) OVER ()) / nullif(max(prediction) OVER () - min(prediction) OVER (), 0)
        ))) END::INT AS bin_number
    FROM line_residuals
)
SELECT bin_number, count(*) AS flight_count, avg(prediction) AS avg_prediction, avg(residual) AS avg_residual,
    stddev_samp(residual) AS sd_residual
FROM binned
GROUP BY bin_number
