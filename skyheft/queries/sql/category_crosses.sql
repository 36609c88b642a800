-- uses: flights_with_aircraft, distance_and_duration_buckets
SELECT flight_id,
    aircraft_type || '.' || airline AS interaction_aircraft_type_airline,
    aircraft_type || '.' || adep AS interaction_aircraft_type_adep,
    adep || '.' || ades AS interaction_adep_ades,
    adep || '.' || ades || '.' || airline AS interaction_adep_ades_airline,
    country_code_ades || '.' || country_code_adep AS interaction_country_code_ades_country_code_adep,
    airline || '.' || aircraft_type_cluster AS interaction_aircraft_type_cluster_airline,
    aircraft_type_cluster || '.' || strftime(flight_date, '%b') AS interaction_aircraft_type_cluster_month_of_year,
    aircraft_type || '.' || strftime(flight_date, '%b') AS interaction_aircraft_type_month_of_year,
    aircraft_type || '.' || distance_category AS interaction_aircraft_type_distance_category,
    left(aircraft_type, 3) || '.' || distance_category AS interaction_aircraft_family_distance_category
FROM flights_with_aircraft
JOIN distance_and_duration_buckets USING (flight_id)
