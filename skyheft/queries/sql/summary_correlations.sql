-- uses: archived_cells
WITH measures AS (
    SELECT name FROM archived_cells GROUP BY name HAVING count(*) = (SELECT count(*) FROM summary_csv_lines)
), complete AS (
    SELECT * FROM archived_cells SEMI JOIN measures USING (name)
    QUALIFY bool_and(coalesce(isfinite(value), false)) OVER (PARTITION BY source_date, flight_id)
), found AS (
    SELECT a.name AS measure_a, b.name AS measure_b, count(*) AS row_count,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM complete a
    JOIN complete b ON a.source_date = b.source_date AND a.flight_id = b.flight_id AND a.name < b.name
    GROUP BY a.name, b.name
)
SELECT a.name AS measure_a, b.name AS measure_b, coalesce(row_count, 0) AS row_count, correlation
FROM measures a
JOIN measures b ON a.name < b.name
LEFT JOIN found ON found.measure_a = a.name AND found.measure_b = b.name
