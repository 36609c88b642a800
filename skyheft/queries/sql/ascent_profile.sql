-- uses: ordered_points
WITH selected AS (
    SELECT flight_id, n, vertical_rate AS rate,
        CASE WHEN rate IS NOT NULL AND lead(rate) OVER w IS NOT NULL THEN (lead(t) OVER w - t) / 1e6 END AS seconds
    FROM ordered_points
    WHERE vertical_rate > 300 OR vertical_rate IS NULL
    WINDOW w AS (PARTITION BY flight_id ORDER BY n)
), sums AS (
    SELECT flight_id, sum(seconds) AS total, sum(rate * seconds) AS weighted,
        last(rate ORDER BY n) * first(seconds ORDER BY n) AS last_term
    FROM selected
    GROUP BY flight_id
)
SELECT flight_id,
    max(vertical_rate) FILTER (vertical_rate > 0) AS max_vertical_rate,
    avg(vertical_rate) FILTER (vertical_rate > 0) AS avg_positive_vertical_rate,
    coalesce(max(total), 0) AS total_time_ascent,
    coalesce(max(weighted), 0) + coalesce(max(last_term), 0) AS cumulative_ascent
FROM ordered_points
LEFT JOIN sums USING (flight_id)
GROUP BY flight_id
