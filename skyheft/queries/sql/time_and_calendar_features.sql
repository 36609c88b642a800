SELECT flight_id,
    coalesce(['Night', 'Morning', 'Afternoon', 'Evening'][offblock_hour // 6 + 1], 'Unknown') AS offblock_time_of_day,
    CASE WHEN offblock_hour IN (7, 8, 17, 18) THEN 'Peak' ELSE 'Off Peak' END AS offblock_is_peak,
    coalesce(['Night', 'Morning', 'Afternoon', 'Evening'][arrival_hour // 6 + 1], 'Unknown') AS arrival_time_of_day,
    CASE WHEN arrival_hour IN (7, 8, 17, 18) THEN 'Peak' ELSE 'Off Peak' END AS arrival_is_peak,
    strftime(flight_date, '%a') AS day_of_week,
    coalesce(day_of_week IN ('Sat', 'Sun'), false) AS is_weekend,
    week(flight_date)::INT AS week_of_year,
    strftime(flight_date, '%b') AS month_of_year
FROM (
    SELECT *, hour(make_timestamp(epoch_us(actual_offblock_time))) AS offblock_hour,
        hour(make_timestamp(epoch_us(arrival_time))) AS arrival_hour
    FROM flights
)
