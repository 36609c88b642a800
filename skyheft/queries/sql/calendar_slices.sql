-- uses: time_and_calendar_features
SELECT flight_id, day_of_week, month_of_year, week_of_year::VARCHAR AS week_of_year FROM time_and_calendar_features
