-- uses: clean_flights
SELECT flight_id,
    CASE WHEN 5 * row_number() OVER (ORDER BY sha256('23:' || flight_id)) <= 4 * count(*) OVER () THEN 'train'
         ELSE 'test' END AS split_name,
    tow
FROM clean_flights
WHERE tow IS NOT NULL
