-- uses: clean_points
-- Position reports in which a flight is identified by its daily file as well.
SELECT * REPLACE ({'source_date': source_date, 'id': flight_id} AS flight_id) FROM clean_points
