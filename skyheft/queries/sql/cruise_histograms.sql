-- uses: clean_points as points
WITH banded AS (
    SELECT flight_id, least(ceil(altitude / 5000), 9) AS altitude_band,
        CASE WHEN groundspeed >= 0 THEN least(greatest(ceil(groundspeed / 100), 1), 8) END AS speed_band
    FROM points
    WHERE phase = 'cruise'
), counted AS (
    SELECT flight_id,
        count(*) FILTER (altitude_band = 1) AS altitude_hist_alt_bin_1,
        count(*) FILTER (altitude_band = 2) AS altitude_hist_alt_bin_2,
        count(*) FILTER (altitude_band = 3) AS altitude_hist_alt_bin_3,
        count(*) FILTER (altitude_band = 4) AS altitude_hist_alt_bin_4,
        count(*) FILTER (altitude_band = 5) AS altitude_hist_alt_bin_5,
        count(*) FILTER (altitude_band = 6) AS altitude_hist_alt_bin_6,
        count(*) FILTER (altitude_band = 7) AS altitude_hist_alt_bin_7,
        count(*) FILTER (altitude_band = 8) AS altitude_hist_alt_bin_8,
        count(*) FILTER (altitude_band = 9) AS altitude_hist_alt_bin_9,
        count(*) FILTER (speed_band = 1) AS groundspeed_hist_speed_bin_1,
        count(*) FILTER (speed_band = 2) AS groundspeed_hist_speed_bin_2,
        count(*) FILTER (speed_band = 3) AS groundspeed_hist_speed_bin_3,
        count(*) FILTER (speed_band = 4) AS groundspeed_hist_speed_bin_4,
        count(*) FILTER (speed_band = 5) AS groundspeed_hist_speed_bin_5,
        count(*) FILTER (speed_band = 6) AS groundspeed_hist_speed_bin_6,
        count(*) FILTER (speed_band = 7) AS groundspeed_hist_speed_bin_7,
        count(*) FILTER (speed_band = 8) AS groundspeed_hist_speed_bin_8
    FROM banded
    GROUP BY flight_id
)
SELECT * FROM (SELECT DISTINCT flight_id FROM points) LEFT JOIN counted USING (flight_id)
