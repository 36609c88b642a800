-- uses: line_residuals
WITH boxes AS (
    SELECT aircraft_type, quantile_cont(residual, 0.25) AS low, median(residual) AS middle,
        quantile_cont(residual, 0.75) AS high
    FROM line_residuals
    GROUP BY aircraft_type
), fenced AS (
    SELECT *, residual BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM line_residuals
    JOIN boxes USING (aircraft_type)
)
SELECT aircraft_type, count(*) AS flight_count, low AS p25_residual, middle AS median_residual, high AS p75_residual,
    min(residual) FILTER (inside) AS lower_whisker, max(residual) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY ALL
