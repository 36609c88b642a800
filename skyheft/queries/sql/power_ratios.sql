-- uses: clean_points as points
SELECT flight_id,
    CASE WHEN bool_or(phase = 'climb') THEN avg(vertical_rate / nullif(groundspeed, 0)) FILTER (phase = 'climb')
         WHEN bool_or(phase IN ('climb', 'descent')) THEN 0 END AS power_ratio_climb,
    CASE WHEN bool_or(phase = 'descent') THEN avg(vertical_rate / nullif(groundspeed, 0)) FILTER (phase = 'descent')
         WHEN bool_or(phase IN ('climb', 'descent')) THEN 0 END AS power_ratio_descent
FROM points
GROUP BY flight_id
