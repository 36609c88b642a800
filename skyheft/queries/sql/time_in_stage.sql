-- uses: ordered_points
SELECT flight_id, coalesce(stage, 0) AS climb_stage, sum(gap) AS total_time,
    100 * sum(gap) / nullif(sum(sum(gap)) OVER (PARTITION BY flight_id), 0) AS percentage_time
FROM ordered_points
WHERE gap IS NOT NULL
GROUP BY flight_id, stage
