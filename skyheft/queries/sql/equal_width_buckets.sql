-- uses: clean_flights as listed
SELECT flight_id,
    CASE WHEN taxi IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (taxi - min(taxi) OVER ()) / nullif(max(taxi) OVER () - min(taxi) OVER (), 0)
    ))) END::INT AS taxiout_time_bucket,
    CASE WHEN logged IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (logged - min(logged) OVER ()) / nullif(max(logged) OVER () - min(logged) OVER (), 0)
    ))) END::INT AS log_flown_distance_bucket,
    CASE WHEN by_route IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (by_route - min(by_route) OVER ()) / nullif(max(by_route) OVER () - min(by_route) OVER (), 0)
    ))) END::INT AS relative_distance_adep_ades,
    CASE WHEN by_both IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (by_both - min(by_both) OVER ()) / nullif(max(by_both) OVER () - min(by_both) OVER (), 0)
    ))) END::INT AS relative_distance_adep_ades_aircraft_type,
    CASE WHEN by_type IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (by_type - min(by_type) OVER ()) / nullif(max(by_type) OVER () - min(by_type) OVER (), 0)
    ))) END::INT AS pct_max_flown_distance_by_aircraft_type
FROM (
    SELECT flight_id, taxiout_time AS taxi, flown_distance AS d, CASE WHEN d > -1 THEN ln(1 + d) END AS logged,
        d / nullif(avg(d) OVER (PARTITION BY adep, ades), 0) AS by_route,
        d / nullif(avg(d) OVER (PARTITION BY adep, ades, aircraft_type), 0) AS by_both,
        d / nullif(max(d) OVER (PARTITION BY aircraft_type), 0) AS by_type
    FROM listed
)
