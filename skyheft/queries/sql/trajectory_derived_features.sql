-- uses: flights_with_measures as measured
SELECT flight_id,
    CASE WHEN median_altitude > -1 THEN ln(1 + median_altitude) END AS log_median_altitude,
    median_altitude ^ 2 AS median_altitude_squared,
    CASE WHEN median_groundspeed > -1 THEN ln(1 + median_groundspeed) END AS log_median_groundspeed,
    heights AS altitude_range, speeds AS groundspeed_range,
    up ^ 2 AS total_time_ascent_squared, down ^ 2 AS total_time_descent_squared,
    up / nullif(flight_duration, 0) AS pct_total_time_ascent,
        down / nullif(flight_duration, 0) AS pct_total_time_descent,
    damp AS avg_humidity_sqrt,
    CASE WHEN heights IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (heights - min(heights) OVER ()) / nullif(max(heights) OVER () - min(heights) OVER (), 0)
    ))) END::INT AS altitude_range_bucket,
    CASE WHEN speeds IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (speeds - min(speeds) OVER ()) / nullif(max(speeds) OVER () - min(speeds) OVER (), 0)
    ))) END::INT AS groundspeed_range_bucket,
    CASE WHEN up IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (up - min(up) OVER ()) / nullif(max(up) OVER () - min(up) OVER (), 0)
    ))) END::INT AS total_time_ascent_bucket,
    CASE WHEN down IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (down - min(down) OVER ()) / nullif(max(down) OVER () - min(down) OVER (), 0)
    ))) END::INT AS total_time_descent_bucket,
    CASE WHEN wind IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (wind - min(wind) OVER ()) / nullif(max(wind) OVER () - min(wind) OVER (), 0)
    ))) END::INT AS headwind_tailwind_bucket,
    CASE WHEN damp IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (damp - min(damp) OVER ()) / nullif(max(damp) OVER () - min(damp) OVER (), 0)
    ))) END::INT AS avg_humidity_bucket
FROM (
    SELECT *, p75_altitude - p25_altitude AS heights, p75_groundspeed - p25_groundspeed AS speeds,
        total_time_ascent AS up, total_time_descent AS down, avg_headwind_tailwind AS wind,
        CASE WHEN avg_humidity >= 0 THEN sqrt(avg_humidity) END AS damp
    FROM measured
)
