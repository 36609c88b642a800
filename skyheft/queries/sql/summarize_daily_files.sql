-- uses: points_per_file as points, summarize_flights
SELECT flight_id.source_date, flight_id.id AS flight_id, * EXCLUDE (flight_id) FROM summarize_flights
