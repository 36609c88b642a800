-- uses: prepared_input as listed, prepared_input as equipped, prepared_input as estimated
-- uses: prepared_input as measured, prepared_input as routes
-- uses: time_and_calendar_features, flight_numeric_features, distance_and_duration_buckets, relative_distance_features
-- uses: equal_width_buckets, airport_traffic_features, route_geometry, trajectory_derived_features, enrich_aircraft
-- uses: linear_weight_features, predicted_weight_deciles
-- The 70 derived features of the prepared flights.
SELECT *
FROM time_and_calendar_features
JOIN flight_numeric_features USING (flight_id)
JOIN distance_and_duration_buckets USING (flight_id)
JOIN relative_distance_features USING (flight_id)
JOIN equal_width_buckets USING (flight_id)
JOIN airport_traffic_features USING (flight_id)
JOIN trajectory_derived_features USING (flight_id)
JOIN (SELECT * EXCLUDE (great_circle_distance_adep_ades, adep_ades_elevation_ft_diff) FROM route_geometry)
    USING (flight_id)
JOIN (SELECT flight_id, is_domestic, aircraft_family FROM collapse_rare_categories) USING (flight_id)
JOIN (SELECT flight_id, mtow_oew_diff, flown_distance_pct_range FROM enrich_aircraft) USING (flight_id)
JOIN (SELECT flight_id, predicted_tow_category FROM predicted_weight_deciles) USING (flight_id)
JOIN (
    SELECT flight_id, lm_predicted_tow_squared, lm_predicted_tow_cubed, log_lm_predicted_tow, r_squared_category
    FROM linear_weight_features
) USING (flight_id)
