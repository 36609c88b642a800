SELECT source_date,
    CASE WHEN file_path IS NULL THEN 'processed' ELSE 'skipped' END AS status,
    CASE WHEN status = 'processed' THEN reports END AS points_read,
    CASE WHEN status = 'processed' THEN summaries END AS flights_written
FROM (
    SELECT source_date, sum(reports)::BIGINT AS reports, count(*) FILTER (reports >= 2) AS summaries
    FROM (SELECT source_date, flight_id, count(*) AS reports FROM trajectory_points GROUP BY ALL)
    GROUP BY source_date
)
LEFT JOIN output_listing ON file_path = 'summaries/' || source_date || '.csv'
