-- uses: endpoint_distance, weather_means
SELECT flight_id, count_trajectory_observations, first_time, last_time, great_circle_distance, max_vertical_rate,
    avg_humidity, avg_headwind_tailwind
FROM (
    SELECT flight_id, min(point_time) AS first_time, max(point_time) AS last_time,
        max(vertical_rate) FILTER (vertical_rate > 0) AS max_vertical_rate
    FROM points
    GROUP BY flight_id
)
JOIN endpoint_distance USING (flight_id)
JOIN weather_means USING (flight_id)
