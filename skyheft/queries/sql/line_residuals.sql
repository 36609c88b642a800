-- uses: clean_flights
-- Flights with a type, a distance and a weight, with the prediction and residual of their type's line.
WITH usable AS (
    SELECT * FROM clean_flights WHERE aircraft_type IS NOT NULL AND flown_distance IS NOT NULL AND tow IS NOT NULL
), lines AS (
    SELECT aircraft_type, avg(tow) AS mean_tow, avg(flown_distance) AS mean_distance,
        CASE WHEN count(DISTINCT flown_distance) > 1 THEN regr_slope(tow, flown_distance) ELSE 0 END AS slope
    FROM usable
    GROUP BY aircraft_type
)
SELECT usable.*, round(mean_tow + slope * (flown_distance - mean_distance), 2) AS prediction,
    round(tow - prediction, 2) AS residual
FROM usable
JOIN lines USING (aircraft_type)
