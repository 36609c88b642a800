-- uses: combine_daily_summaries
SELECT flight_id, aircraft_type, tow, count(source_date) OVER (PARTITION BY flight_id) AS summary_count,
    summary.* EXCLUDE (flight_id, p25_altitude, p75_altitude, power_ratio_descent)
FROM flights
LEFT JOIN combine_daily_summaries summary USING (flight_id)
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY count_trajectory_observations DESC NULLS LAST,
    source_date) = 1
