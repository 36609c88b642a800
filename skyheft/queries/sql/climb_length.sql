-- uses: ordered_points
WITH legs AS (
    SELECT flight_id, t, latitude, longitude, lead(latitude) OVER w AS to_latitude,
        lead(longitude) OVER w AS to_longitude
    FROM ordered_points
    WHERE phase = 'climb'
    WINDOW w AS (PARTITION BY flight_id ORDER BY n)
), climbs AS (
    SELECT flight_id, (max(t) - min(t)) / 1e6 AS climb_duration,
        coalesce(sum(2 * 6371 * asin(sqrt(
            sin(radians(to_latitude - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(to_latitude)) * sin(radians(to_longitude - longitude) / 2) ^ 2
        ))), 0) AS climb_distance
    FROM legs
    GROUP BY flight_id
)
SELECT * FROM (SELECT DISTINCT flight_id FROM ordered_points) LEFT JOIN climbs USING (flight_id)
