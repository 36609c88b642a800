-- uses: all_measures
SELECT flight_id, total_time_climb_4, percentage_time_climb_na, count_trajectory_observations, great_circle_distance,
    max_altitude, median_groundspeed, avg_headwind_tailwind, cumulative_ascent, cumulative_descent, altitude_kurtosis,
    total_time_phase_climb, altitude_iqr_cruise, max_acceleration, avg_crosswind_cruise, altitude_hist_alt_bin_7,
    groundspeed_hist_speed_bin_5, total_phase_transitions, avg_altitude_segment_arrival, power_ratio_climb,
    climb_distance
FROM all_measures
