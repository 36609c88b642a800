-- uses: distance_and_duration_buckets, route_geometry, flight_numeric_features
SELECT flight_id, distance_category, distance_bucket::VARCHAR AS distance_bucket,
    flight_minus_taxiout_duration_bucket::VARCHAR AS flight_minus_taxiout_duration_bucket,
    great_circle_distance_bucket::VARCHAR AS great_circle_distance_bucket,
    round_even(flown_velocity, 0)::BIGINT::VARCHAR AS flown_velocity
FROM distance_and_duration_buckets
JOIN route_geometry USING (flight_id)
JOIN flight_numeric_features USING (flight_id)
