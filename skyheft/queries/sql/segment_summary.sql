-- uses: clean_points as points
SELECT flight_id,
    CASE WHEN bool_or(departing) THEN avg(vertical_rate) FILTER (departing) ELSE 0 END
        AS avg_vertical_rate_segment_departure,
    CASE WHEN bool_or(arriving) THEN avg(vertical_rate) FILTER (arriving) ELSE 0 END
        AS avg_vertical_rate_segment_arrival,
    CASE WHEN bool_or(departing) THEN avg(groundspeed) FILTER (departing) ELSE 0 END
        AS avg_groundspeed_segment_departure,
    CASE WHEN bool_or(arriving) THEN avg(groundspeed) FILTER (arriving) ELSE 0 END
        AS avg_groundspeed_segment_arrival,
    CASE WHEN bool_or(departing) THEN avg(altitude) FILTER (departing) ELSE 0 END
        AS avg_altitude_segment_departure,
    CASE WHEN bool_or(arriving) THEN avg(altitude) FILTER (arriving) ELSE 0 END
        AS avg_altitude_segment_arrival
FROM (
    SELECT *, t <= min(t) OVER w + 600000000 AS departing,
        t > min(t) OVER w + 600000000 AND t >= max(t) OVER w - 600000000 AS arriving
    FROM points
    WINDOW w AS (PARTITION BY flight_id)
)
GROUP BY flight_id
