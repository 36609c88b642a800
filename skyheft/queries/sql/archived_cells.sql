-- One row per archived summary line and distinct name in its header, with that cell as a number.
SELECT source_date, flight_id, name,
    CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?Inf')
         THEN try_cast(cell AS DOUBLE) END AS value
FROM (
    SELECT source_date, flight_id, unnest(names) AS name, trim(unnest(cells), ' ') AS cell,
        generate_subscripts(names, 1) AS place
    FROM (SELECT *, string_split(header_text, ',') AS names,
        string_split(line_text, ',') AS cells FROM summary_csv_lines)
)
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_date, flight_id, name ORDER BY place) = 1
