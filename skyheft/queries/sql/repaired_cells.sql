-- uses: archived_cells as cells
-- Summary cells with infinities, and then negative altitudes, replaced by their measure's median.
WITH middle AS (
    SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY value) AS place,
        count(*) OVER (PARTITION BY name) AS n
    FROM cells
    WHERE value IS NOT NULL
    QUALIFY place IN ((n + 1) // 2, n // 2 + 1)
), medians AS (
    SELECT name, (min(value) + max(value)) / 2 AS median FROM middle GROUP BY name
), bounded AS (
    SELECT cells.* REPLACE (
        CASE WHEN isfinite(value) OR name IN ('count_trajectory_observations', 'median_track') THEN value
             WHEN isinf(value) AND isfinite(median) THEN median END AS value
    )
    FROM cells
    LEFT JOIN medians USING (name)
)
SELECT * REPLACE (
    CASE WHEN value < 0 AND name IN ('median_altitude', 'p25_altitude', 'p75_altitude', 'max_altitude')
         THEN median(value) OVER (PARTITION BY name) ELSE value END AS value
)
FROM bounded
