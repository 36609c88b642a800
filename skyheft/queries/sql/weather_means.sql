-- uses: clean_points as points
SELECT flight_id, avg(headwind) AS avg_headwind_tailwind, avg(specific_humidity) AS avg_humidity
FROM points
GROUP BY flight_id
