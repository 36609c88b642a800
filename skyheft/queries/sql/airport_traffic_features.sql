-- uses: clean_flights as listed
SELECT flight_id, d AS departure_traffic, a AS arrival_traffic, d * d AS departure_traffic_squared,
    a * a AS arrival_traffic_squared, d * a AS product_departure_traffic_arrival_traffic,
    CASE WHEN d IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (d - min(d) OVER ()) / nullif(max(d) OVER () - min(d) OVER (), 0)
    ))) END::INT AS departure_traffic_bucket,
    CASE WHEN a IS NOT NULL THEN least(10, greatest(1, ceil(
        10 * (a - min(a) OVER ()) / nullif(max(a) OVER () - min(a) OVER (), 0)
    ))) END::INT AS arrival_traffic_bucket
FROM (
    SELECT flight_id, count(*) OVER (PARTITION BY adep, flight_date) AS d,
        count(*) OVER (PARTITION BY ades, flight_date) AS a
    FROM listed
)
