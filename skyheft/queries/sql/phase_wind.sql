-- uses: flight_phases
SELECT flight_id,
    max(headwind) FILTER (phase = 'climb') AS avg_headwind_climb,
    max(headwind) FILTER (phase = 'cruise') AS avg_headwind_cruise,
    max(headwind) FILTER (phase = 'descent') AS avg_headwind_descent,
    max(headwind) FILTER (phase = 'other') AS avg_headwind_other,
    max(crosswind) FILTER (phase = 'climb') AS avg_crosswind_climb,
    max(crosswind) FILTER (phase = 'cruise') AS avg_crosswind_cruise,
    max(crosswind) FILTER (phase = 'descent') AS avg_crosswind_descent,
    max(crosswind) FILTER (phase = 'other') AS avg_crosswind_other
FROM flight_phases
GROUP BY flight_id
