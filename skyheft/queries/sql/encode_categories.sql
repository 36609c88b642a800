-- uses: clean_flights
WITH labelled AS (
    SELECT * FROM clean_flights WHERE tow IS NOT NULL
), ranked AS (
    SELECT flight_id,
        (SELECT place FROM (SELECT DISTINCT aircraft_type AS level,
            dense_rank() OVER (ORDER BY aircraft_type) AS place FROM labelled)
         WHERE level = flight.aircraft_type) AS aircraft_type,
        (SELECT place FROM (SELECT DISTINCT airline AS level,
            dense_rank() OVER (ORDER BY airline) AS place FROM labelled)
         WHERE level = flight.airline) AS airline,
        (SELECT place FROM (SELECT DISTINCT adep AS level, dense_rank() OVER (ORDER BY adep) AS place FROM labelled)
         WHERE level = flight.adep) AS adep,
        (SELECT place FROM (SELECT DISTINCT ades AS level, dense_rank() OVER (ORDER BY ades) AS place FROM labelled)
         WHERE level = flight.ades) AS ades,
        (SELECT place FROM (SELECT DISTINCT taxiout_time AS level,
            dense_rank() OVER (ORDER BY taxiout_time) AS place FROM labelled)
         WHERE level = flight.taxiout_time) AS taxiout_time,
        (SELECT place FROM (SELECT DISTINCT flown_distance AS level,
            dense_rank() OVER (ORDER BY flown_distance) AS place FROM labelled)
         WHERE level = flight.flown_distance) AS flown_distance,
        (SELECT count(DISTINCT aircraft_type) FROM labelled) AS types,
        (SELECT count(DISTINCT adep) FROM labelled) AS origins,
        (SELECT count(DISTINCT ades) FROM labelled) AS destinations,
        (SELECT count(DISTINCT taxiout_time) FROM labelled) AS taxi_times
    FROM clean_flights flight
)
SELECT flight_id,
    coalesce(aircraft_type, 0) AS aircraft_type_code,
    coalesce(airline, 0) AS airline_code,
    coalesce(adep, 0) AS adep_code,
    coalesce(ades, 0) AS ades_code,
    coalesce(aircraft_type + types * (airline - 1), 0) AS aircraft_type_airline_code,
    coalesce(adep + origins * (ades - 1), 0) AS adep_ades_code,
    coalesce(adep + origins * (ades - 1) + origins * destinations * (airline - 1), 0) AS adep_ades_airline_code,
    coalesce(taxiout_time + taxi_times * (flown_distance - 1), 0) AS taxiout_time_flown_distance_code
FROM ranked
