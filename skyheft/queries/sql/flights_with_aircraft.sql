-- uses: clean_flights
-- Flights with their type's specifications and cluster.
SELECT clean_flights.*, aircraft_type_cluster,
    CASE WHEN isfinite(oew) THEN oew END AS oew,
    CASE WHEN isfinite(mtow) THEN mtow END AS mtow,
    CASE WHEN isfinite(range_nm) THEN range_nm END AS range_nm
FROM clean_flights
LEFT JOIN aircraft_specs USING (aircraft_type)
LEFT JOIN aircraft_clusters USING (aircraft_type)
