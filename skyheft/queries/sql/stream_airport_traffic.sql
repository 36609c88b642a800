SELECT airport_code, flight_date, count(*) FILTER (departs) AS departure_traffic,
    count(*) FILTER (NOT departs) AS arrival_traffic
FROM (
    SELECT adep AS airport_code, flight_date, true AS departs FROM flights
    UNION ALL
    SELECT ades, flight_date, false FROM flights
)
GROUP BY ALL
