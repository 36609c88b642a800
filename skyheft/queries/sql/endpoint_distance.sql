-- uses: ordered_points
SELECT a.flight_id, b.n AS count_trajectory_observations,
    2 * 6371 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    )) AS great_circle_distance
FROM ordered_points a
JOIN (SELECT * FROM ordered_points WHERE gap IS NULL) b ON a.flight_id = b.flight_id
WHERE a.n = 1
