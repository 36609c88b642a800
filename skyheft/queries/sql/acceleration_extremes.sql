-- uses: annotate_points
SELECT flight_id, max(acceleration) AS max_acceleration, min(acceleration) AS min_acceleration
FROM annotate_points
GROUP BY flight_id
