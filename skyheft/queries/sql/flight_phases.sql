-- uses: clean_points as points
-- One row per flight and phase, with zeros for a phase that the flight never enters.
WITH entered AS (
    SELECT flight_id, phase, avg(altitude) AS altitude, avg(groundspeed) AS groundspeed,
        avg(headwind) AS headwind, avg(crosswind) AS crosswind, (max(t) - min(t)) / 1e6 AS seconds,
        quantile_cont(altitude, 0.75) - quantile_cont(altitude, 0.25) AS spread
    FROM points
    GROUP BY flight_id, phase
)
SELECT * FROM entered
UNION ALL
SELECT flight_id, phase, 0, 0, 0, 0, 0, 0
FROM (SELECT DISTINCT flight_id, unnest(['climb', 'cruise', 'descent', 'other']) AS phase FROM entered)
ANTI JOIN entered USING (flight_id, phase)
