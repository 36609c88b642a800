-- uses: clean_points as points
SELECT flight_id,
    median(track) AS median_track,
    quantile_cont(altitude, 0.99) AS max_altitude,
    median(altitude) AS median_altitude,
    quantile_cont(altitude, 0.25) AS p25_altitude,
    quantile_cont(altitude, 0.75) AS p75_altitude,
    p75_altitude - p25_altitude AS iqr_altitude,
    stddev_samp(altitude) AS sd_altitude,
    quantile_cont(groundspeed, 0.99) AS max_groundspeed,
    median(groundspeed) AS median_groundspeed,
    quantile_cont(groundspeed, 0.25) AS p25_groundspeed,
    quantile_cont(groundspeed, 0.75) AS p75_groundspeed,
    p75_groundspeed - p25_groundspeed AS iqr_groundspeed,
    stddev_samp(groundspeed) AS sd_groundspeed
FROM points
GROUP BY flight_id
