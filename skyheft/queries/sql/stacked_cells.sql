-- uses: archived_cells, points_per_file as points, all_measures
-- The cells of computed and archived daily summaries together.
SELECT *, true AS archived FROM archived_cells
UNION ALL
SELECT flight_id.source_date, flight_id.id, name, value, false
FROM all_measures UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (flight_id))))
