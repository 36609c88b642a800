-- uses: ordered_points
SELECT flight_id,
    coalesce(sum(gap) FILTER (phase = 'climb'), 0) AS dwell_seconds_climb,
    coalesce(sum(gap) FILTER (phase = 'cruise'), 0) AS dwell_seconds_cruise,
    coalesce(sum(gap) FILTER (phase = 'descent'), 0) AS dwell_seconds_descent,
    coalesce(sum(gap) FILTER (phase = 'other'), 0) AS dwell_seconds_other,
    coalesce(sum(vertical_rate * gap / 60) FILTER (vertical_rate > 300), 0) AS feet_gained,
    coalesce(sum(-vertical_rate * gap / 60) FILTER (vertical_rate < -300), 0) AS feet_lost,
    min(vertical_rate) FILTER (vertical_rate < 0) AS steepest_descent_rate,
    avg(u * sin(radians(track)) + v * cos(radians(track))) AS avg_tailwind
FROM ordered_points
GROUP BY flight_id
