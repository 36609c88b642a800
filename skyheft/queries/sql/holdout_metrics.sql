-- uses: clean_flights
WITH drawn AS (
    SELECT *, 5 * row_number() OVER (ORDER BY sha256('23:' || flight_id)) <= 4 * count(*) OVER () AS is_train
    FROM clean_flights
    WHERE aircraft_type IS NOT NULL AND flown_distance IS NOT NULL AND tow IS NOT NULL
), lines AS (
    SELECT aircraft_type, avg(tow) AS mean_tow, avg(flown_distance) AS mean_distance,
        CASE WHEN count(DISTINCT flown_distance) > 1 THEN regr_slope(tow, flown_distance) ELSE 0 END AS slope
    FROM drawn
    WHERE is_train
    GROUP BY aircraft_type
), tested AS (
    SELECT tow, train_mean, coalesce(mean_tow + slope * (flown_distance - mean_distance), train_mean) - tow AS e
    FROM (SELECT *, avg(tow) FILTER (is_train) OVER () AS train_mean FROM drawn)
    LEFT JOIN lines USING (aircraft_type)
    WHERE NOT is_train
)
SELECT (SELECT count(*) FROM drawn WHERE is_train) AS train_count, count(*) AS test_count, avg(e) AS bias,
    avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse, 100 * avg(abs(e / nullif(tow, 0))) AS mape,
    1 - sum(e * e) / nullif(sum((train_mean - tow) ^ 2), 0) AS r_squared
FROM tested
