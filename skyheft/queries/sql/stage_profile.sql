-- uses: ordered_points
SELECT flight_id,
    coalesce(time_1, 0) AS total_time_climb_1,
    coalesce(time_2, 0) AS total_time_climb_2,
    coalesce(time_3, 0) AS total_time_climb_3,
    coalesce(time_4, 0) AS total_time_climb_4,
    coalesce(time_5, 0) AS total_time_climb_5,
    coalesce(time_6, 0) AS total_time_climb_6,
    coalesce(time_7, 0) AS total_time_climb_7,
    coalesce(time_na, 0) AS total_time_climb_na,
    CASE WHEN time_1 IS NULL THEN 0 ELSE 100 * time_1 / nullif(total, 0) END AS percentage_time_climb_1,
    CASE WHEN time_2 IS NULL THEN 0 ELSE 100 * time_2 / nullif(total, 0) END AS percentage_time_climb_2,
    CASE WHEN time_3 IS NULL THEN 0 ELSE 100 * time_3 / nullif(total, 0) END AS percentage_time_climb_3,
    CASE WHEN time_4 IS NULL THEN 0 ELSE 100 * time_4 / nullif(total, 0) END AS percentage_time_climb_4,
    CASE WHEN time_5 IS NULL THEN 0 ELSE 100 * time_5 / nullif(total, 0) END AS percentage_time_climb_5,
    CASE WHEN time_6 IS NULL THEN 0 ELSE 100 * time_6 / nullif(total, 0) END AS percentage_time_climb_6,
    CASE WHEN time_7 IS NULL THEN 0 ELSE 100 * time_7 / nullif(total, 0) END AS percentage_time_climb_7,
    CASE WHEN time_na IS NULL THEN 0 ELSE 100 * time_na / nullif(total, 0) END AS percentage_time_climb_na
FROM (
    SELECT flight_id, sum(gap) AS total,
        sum(gap) FILTER (stage = 1) AS time_1,
        sum(gap) FILTER (stage = 2) AS time_2,
        sum(gap) FILTER (stage = 3) AS time_3,
        sum(gap) FILTER (stage = 4) AS time_4,
        sum(gap) FILTER (stage = 5) AS time_5,
        sum(gap) FILTER (stage = 6) AS time_6,
        sum(gap) FILTER (stage = 7) AS time_7,
        sum(gap) FILTER (stage IS NULL) AS time_na
    FROM ordered_points
    GROUP BY flight_id
    HAVING count(*) >= 2
)
