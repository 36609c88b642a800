-- uses: archived_cells
PIVOT archived_cells ON name IN (
    'total_time_climb_1', 'total_time_climb_4', 'total_time_climb_na', 'percentage_time_climb_na',
    'count_trajectory_observations', 'great_circle_distance', 'median_track', 'max_altitude', 'median_altitude',
    'p25_altitude', 'p75_altitude', 'avg_headwind_tailwind', 'avg_humidity', 'max_vertical_rate', 'min_vertical_rate',
    'max_acceleration', 'min_acceleration', 'power_ratio_climb', 'power_ratio_descent', 'climb_distance'
) USING max(value) GROUP BY source_date, flight_id
