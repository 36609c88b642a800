-- uses: flight_phases
SELECT flight_id,
    max(altitude) FILTER (phase = 'climb') AS avg_altitude_climb,
    max(altitude) FILTER (phase = 'cruise') AS avg_altitude_cruise,
    max(altitude) FILTER (phase = 'descent') AS avg_altitude_descent,
    max(altitude) FILTER (phase = 'other') AS avg_altitude_other,
    max(groundspeed) FILTER (phase = 'climb') AS avg_groundspeed_climb,
    max(groundspeed) FILTER (phase = 'cruise') AS avg_groundspeed_cruise,
    max(groundspeed) FILTER (phase = 'descent') AS avg_groundspeed_descent,
    max(groundspeed) FILTER (phase = 'other') AS avg_groundspeed_other,
    max(seconds) FILTER (phase = 'climb') AS total_time_phase_climb,
    max(seconds) FILTER (phase = 'cruise') AS total_time_phase_cruise,
    max(seconds) FILTER (phase = 'descent') AS total_time_phase_descent,
    max(seconds) FILTER (phase = 'other') AS total_time_phase_other,
    max(spread) FILTER (phase = 'climb') AS altitude_iqr_climb,
    max(spread) FILTER (phase = 'cruise') AS altitude_iqr_cruise,
    max(spread) FILTER (phase = 'descent') AS altitude_iqr_descent,
    max(spread) FILTER (phase = 'other') AS altitude_iqr_other
FROM flight_phases
GROUP BY flight_id
