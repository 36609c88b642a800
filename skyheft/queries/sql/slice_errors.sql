-- uses: line_residuals
-- Errors per value of each text column of a table "slices", which is keyed by flight_id.
SELECT slice_name, slice_value, count(*) AS flight_count,
    100 * count(*) / (SELECT count(*) FROM line_residuals) AS pct_of_total,
    avg(abs(residual)) AS mae, sqrt(avg(residual ^ 2)) AS rmse, avg(tow) AS avg_tow,
    mae / nullif(avg_tow, 0) AS max_pct_tow, 100 * avg(abs(residual / nullif(tow, 0))) AS mape,
    avg(flown_distance) AS avg_dist, min(prediction) AS min_prediction, max(prediction) AS max_prediction,
    min(tow) AS min_tow, max(tow) AS max_tow
FROM (FROM slices UNPIVOT INCLUDE NULLS (slice_value FOR slice_name IN (COLUMNS(* EXCLUDE (flight_id)))))
JOIN line_residuals USING (flight_id)
GROUP BY slice_name, slice_value
