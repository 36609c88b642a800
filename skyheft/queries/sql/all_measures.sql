-- uses: stage_profile, endpoint_distance, distribution_profile, weather_means, ascent_profile, descent_profile
-- uses: shape_moments, phase_summary, acceleration_extremes, phase_wind, cruise_histograms, phase_transitions
-- uses: segment_summary, power_ratios, climb_length
-- The 99 measures of every flight with at least two reports.
SELECT *
FROM stage_profile
JOIN endpoint_distance USING (flight_id)
JOIN distribution_profile USING (flight_id)
JOIN weather_means USING (flight_id)
JOIN ascent_profile USING (flight_id)
JOIN descent_profile USING (flight_id)
JOIN shape_moments USING (flight_id)
JOIN phase_summary USING (flight_id)
JOIN acceleration_extremes USING (flight_id)
JOIN phase_wind USING (flight_id)
JOIN cruise_histograms USING (flight_id)
JOIN phase_transitions USING (flight_id)
JOIN segment_summary USING (flight_id)
JOIN power_ratios USING (flight_id)
JOIN climb_length USING (flight_id)
