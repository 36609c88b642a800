SELECT *, country_code_adep = country_code_ades AS is_domestic, left(aircraft_type, 3) AS aircraft_family
FROM (
    SELECT flight_id,
        CASE WHEN airline IS NOT NULL AND 400 * count(*) OVER (PARTITION BY airline) <= count(airline) OVER ()
             THEN 'Rare' ELSE airline END AS airline,
        CASE WHEN aircraft_type IS NOT NULL
            AND 400 * count(*) OVER (PARTITION BY aircraft_type) <= count(aircraft_type) OVER ()
             THEN 'Rare' ELSE aircraft_type END AS aircraft_type,
        CASE WHEN adep IS NOT NULL AND count(*) OVER (PARTITION BY adep) <= 3
             THEN 'Rare' ELSE adep END AS adep,
        CASE WHEN ades IS NOT NULL AND count(*) OVER (PARTITION BY ades) <= 3
             THEN 'Rare' ELSE ades END AS ades,
        CASE WHEN country_code_adep IS NOT NULL AND count(*) OVER (PARTITION BY country_code_adep) <= 3
             THEN 'Rare' ELSE country_code_adep END AS country_code_adep,
        CASE WHEN country_code_ades IS NOT NULL AND count(*) OVER (PARTITION BY country_code_ades) <= 3
             THEN 'Rare' ELSE country_code_ades END AS country_code_ades
    FROM flights
)
