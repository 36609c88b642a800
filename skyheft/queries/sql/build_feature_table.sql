-- uses: derived_features
SELECT flight_id, offblock_time_of_day, week_of_year, is_domestic, aircraft_family, log_flown_velocity,
    taxiout_to_flight_duration_sqrt, distance_category, distance_bucket, relative_distance_aircraft_type_airline,
    relative_distance_adep_ades, departure_traffic, arrival_traffic_bucket, flown_distance_over_great_circle,
    great_circle_distance_bucket, log_median_altitude, pct_total_time_ascent, avg_humidity_bucket,
    flown_distance_pct_range, predicted_tow_category, log_lm_predicted_tow, r_squared_category
FROM derived_features
