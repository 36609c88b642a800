-- uses: flights_with_line_estimate as estimated
SELECT flight_id, lm_predicted_tow, lm_predicted_tow_r_squared,
    p * p AS lm_predicted_tow_squared,
    p * p * p AS lm_predicted_tow_cubed,
    CASE WHEN p > -1 THEN ln(1 + p) END AS log_lm_predicted_tow,
    flight_duration * p AS interaction_flight_duration_predicted_tow,
    flown_distance * p AS interaction_flown_distance_predicted_tow,
    flown_distance * r AS interaction_flown_distance_r_squared,
    taxiout_time * r AS interaction_taxiout_time_r_squared,
    CASE WHEN r > 0.9 THEN 'Excellent' WHEN r > 0.7 THEN 'Good' WHEN r > 0.5 THEN 'Average' WHEN r > 0 THEN 'Poor'
         WHEN r = 0 THEN 'Very Poor' END AS r_squared_category
FROM (SELECT *, lm_predicted_tow AS p, lm_predicted_tow_r_squared AS r FROM estimated)
