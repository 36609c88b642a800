-- uses: line_residuals
SELECT aircraft_type, side,
    row_number() OVER (
        PARTITION BY aircraft_type, side ORDER BY CASE side WHEN 'lowest' THEN residual ELSE -residual END, flight_id
    )::INT AS side_rank,
    flight_id, flown_distance, tow AS actual_tow, prediction, residual
FROM (SELECT *, unnest(['lowest', 'highest']) AS side FROM line_residuals)
QUALIFY side_rank <= 10
