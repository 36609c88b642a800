-- uses: clean_flights as listed
SELECT flight_id,
    d / nullif(avg(d) OVER (PARTITION BY aircraft_type), 0) AS relative_distance_aircraft_type,
    d / nullif(avg(d) OVER (PARTITION BY airline), 0) AS relative_distance_airline,
    d / nullif(avg(d) OVER (PARTITION BY aircraft_type, airline), 0) AS relative_distance_aircraft_type_airline,
    v / nullif(avg(v) OVER (PARTITION BY aircraft_type), 0) AS relative_flown_velocity_aircraft_type
FROM (SELECT *, flown_distance AS d, d / nullif(flight_duration, 0) AS v FROM listed)
