-- uses: flights_with_aircraft as equipped
SELECT flight_id, aircraft_type, oew, mtow, range_nm, aircraft_type_cluster, mtow - oew AS mtow_oew_diff,
    flown_distance / nullif(range_nm, 0) AS flown_distance_pct_range
FROM equipped
