WITH split AS (
    SELECT line_id, file_name,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),){18}')
             THEN regexp_extract_all(line_text || ',', '("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),', 1) END AS fields
    FROM flight_csv_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'flight_id,')
), unquoted AS (
    SELECT line_id, file_name, [
        nullif(nullif(trim(
            CASE WHEN starts_with(field, '"')
                 THEN replace(regexp_extract(field, '^"(([^"]|"")*)"', 1), '""', '"')
                      || regexp_replace(field, '^"([^"]|"")*"', '')
                 ELSE field END, ' '), ''), 'NA')
        FOR field IN fields
    ] AS cells
    FROM split
), typed AS (
    SELECT line_id, file_name, cells,
        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ' AS instant,
        CASE WHEN regexp_full_match(cells[1], '[+-]?\d+') THEN try_cast(cells[1] AS BIGINT) END AS flight_id,
        CASE WHEN regexp_full_match(cells[2], '\d{4}-\d\d-\d\d') THEN try_cast(cells[2] AS DATE) END AS flight_date,
        cells[3] AS callsign, cells[4] AS adep, cells[5] AS name_adep, cells[6] AS country_code_adep,
        cells[7] AS ades, cells[8] AS name_ades, cells[9] AS country_code_ades,
        CASE WHEN regexp_full_match(cells[10], instant)
            THEN try_cast(cells[10] AS TIMESTAMPTZ) END AS actual_offblock_time,
        CASE WHEN regexp_full_match(cells[11], instant) THEN try_cast(cells[11] AS TIMESTAMPTZ) END AS arrival_time,
        cells[12] AS aircraft_type, cells[13] AS wtc, cells[14] AS airline,
        [CASE WHEN regexp_full_match(cell, number) AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) END
         FOR cell IN cells[15:18]] AS numbers,
        numbers[1] AS flight_duration, numbers[2] AS taxiout_time, numbers[3] AS flown_distance, numbers[4] AS tow
    FROM unquoted
)
SELECT line_id, file_name,
    CASE WHEN cells IS NULL THEN 'bad_shape'
         WHEN flight_id IS NULL THEN 'no_id'
         WHEN list_count(numbers) < list_count(cells[15:18]) OR (flight_date IS NULL AND cells[2] IS NOT NULL)
              OR list_count([actual_offblock_time, arrival_time]) < list_count(cells[10:11]) THEN 'bad_value'
         ELSE 'ok' END AS status,
    tow IS NOT NULL AS labelled,
    * EXCLUDE (line_id, file_name, cells, number, instant, numbers)
FROM typed
