-- uses: line_residuals
SELECT flight_date, count(*) AS flight_count, avg(residual) AS avg_residual, stddev_samp(residual) AS sd_residual,
    min(residual) AS min_residual, max(residual) AS max_residual
FROM line_residuals
GROUP BY flight_date
