-- uses: clean_points as points
SELECT flight_id,
    avg(altitude_score ^ 3) AS altitude_skewness,
    avg(altitude_score ^ 4) - 3 AS altitude_kurtosis,
    avg(groundspeed_score ^ 3) AS groundspeed_skewness,
    avg(groundspeed_score ^ 4) - 3 AS groundspeed_kurtosis
FROM (
    SELECT flight_id,
        CASE WHEN min(altitude) OVER w < max(altitude) OVER w
             THEN (altitude - avg(altitude) OVER w) / stddev_samp(altitude) OVER w END AS altitude_score,
        CASE WHEN min(groundspeed) OVER w < max(groundspeed) OVER w
             THEN (groundspeed - avg(groundspeed) OVER w) / stddev_samp(groundspeed) OVER w END AS groundspeed_score
    FROM points
    WINDOW w AS (PARTITION BY flight_id)
)
GROUP BY flight_id
