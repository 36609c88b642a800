-- Flights with non-finite numbers as null.
SELECT * REPLACE (
    CASE WHEN isfinite(flight_duration) THEN flight_duration END AS flight_duration,
    CASE WHEN isfinite(taxiout_time) THEN taxiout_time END AS taxiout_time,
    CASE WHEN isfinite(flown_distance) THEN flown_distance END AS flown_distance,
    CASE WHEN isfinite(tow) THEN tow END AS tow
)
FROM flights
