-- uses: clean_flights as listed
SELECT flight_id, v AS flown_velocity,
    CASE WHEN t < 30 THEN 0 ELSE t - 30 END AS cruise_duration,
    CASE WHEN t > -1 THEN ln(1 + t) END AS log_flight_duration,
    CASE WHEN d > -1 THEN ln(1 + d) END AS log_flown_distance,
    CASE WHEN v > -1 THEN ln(1 + v) END AS log_flown_velocity,
    d * d AS flown_distance_squared,
    CASE WHEN d >= 0 THEN sqrt(d) END AS flown_distance_sqrt,
    v * v AS flown_velocity_squared,
    CASE WHEN v >= 0 THEN sqrt(v) END AS flown_velocity_sqrt,
    x * x AS taxiout_time_squared,
    x / nullif(t, 0) AS taxiout_to_flight_duration_ratio,
    CASE WHEN x / nullif(t, 0) >= 0 THEN sqrt(x / t) END AS taxiout_to_flight_duration_sqrt
FROM (SELECT flight_id, flown_distance AS d, flight_duration AS t, taxiout_time AS x, d / nullif(t, 0) AS v FROM listed)
