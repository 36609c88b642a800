WITH files AS (
    SELECT flight_id, source_date FROM trajectory_points UNION SELECT flight_id, source_date FROM summary_csv_lines
), summarised AS (
    SELECT flight_id FROM trajectory_points GROUP BY ALL HAVING count(*) >= 2 UNION SELECT flight_id
        FROM summary_csv_lines
), codes AS (
    SELECT ident FROM airports UNION SELECT gps_code FROM airports
)
SELECT flight_date, count(*) AS flight_count,
    count(*) FILTER (isfinite(tow)) AS labelled_count,
    count(*) FILTER (flight_id NOT IN (FROM summarised)) AS without_summary,
    count(*) FILTER (flight_id IN (SELECT flight_id FROM files GROUP BY ALL HAVING count(*) > 1)) AS in_several_files,
    count(*) FILTER ((aircraft_type IN (SELECT aircraft_type FROM aircraft_specs)) IS NOT TRUE) AS without_specs,
    count(*) FILTER ((aircraft_type IN (SELECT aircraft_type FROM aircraft_clusters)) IS NOT TRUE) AS without_cluster,
    count(*) FILTER ((adep IN (FROM codes)) IS NOT TRUE) AS unknown_adep,
    count(*) FILTER ((ades IN (FROM codes)) IS NOT TRUE) AS unknown_ades
FROM flights
GROUP BY flight_date
