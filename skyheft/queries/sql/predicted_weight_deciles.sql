-- uses: flights_with_line_estimate as estimated
WITH sorted AS (
    SELECT list(lm_predicted_tow ORDER BY lm_predicted_tow) AS items FROM estimated WHERE lm_predicted_tow IS NOT NULL
), edges AS (
    SELECT DISTINCT items[tenths // 10 + 1]
        + tenths % 10 / 10 * (items[(tenths + 9) // 10 + 1] - items[tenths // 10 + 1]) AS edge
    FROM (SELECT items, unnest(generate_series(0, 10)) * (len(items) - 1) AS tenths FROM sorted)
)
SELECT flight_id, lm_predicted_tow,
    CASE WHEN lm_predicted_tow IS NOT NULL
         THEN greatest(1, (SELECT count(*) FROM edges WHERE edge < lm_predicted_tow)) END::INT AS predicted_tow_category
FROM estimated
