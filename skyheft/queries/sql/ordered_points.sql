-- uses: clean_points as points
-- Position reports with their number in the flight and the seconds to the next report.
SELECT *, (lead(t) OVER (PARTITION BY flight_id ORDER BY n) - t) / 1e6 AS gap
FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY t, point_seq) AS n FROM points)
