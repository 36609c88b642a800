-- uses: flights_with_aircraft
SELECT flight_id, aircraft_type, airline, adep, ades, country_code_adep, country_code_ades,
    aircraft_type_cluster::VARCHAR AS aircraft_type_cluster,
    airline || '.' || aircraft_type_cluster AS interaction_aircraft_type_cluster_airline
FROM flights_with_aircraft
