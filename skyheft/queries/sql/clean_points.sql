-- Position reports with non-finite numbers as null, and what follows from each report alone.
SELECT *,
    epoch_us(point_time) AS t,
    CASE WHEN vertical_rate <= -2000 THEN 1 WHEN vertical_rate <= -1000 THEN 2 WHEN vertical_rate <= -300 THEN 3
         WHEN vertical_rate <= 300 THEN 4 WHEN vertical_rate <= 1000 THEN 5 WHEN vertical_rate <= 2000 THEN 6
         WHEN vertical_rate > 2000 THEN 7 END AS stage,
    CASE WHEN altitude < 10000 AND vertical_rate > 300 THEN 'climb'
         WHEN altitude < 10000 AND vertical_rate < -300 THEN 'descent'
         WHEN altitude > 10000 AND abs(vertical_rate) < 300 THEN 'cruise'
         ELSE 'other' END AS phase,
    u * cos(radians(track)) + v * sin(radians(track)) AS headwind,
    u * sin(radians(track)) - v * cos(radians(track)) AS crosswind
FROM (
    SELECT flight_id, source_date, point_seq, point_time,
        CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
        CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
        CASE WHEN isfinite(altitude) THEN altitude END AS altitude,
        CASE WHEN isfinite(groundspeed) THEN groundspeed END AS groundspeed,
        CASE WHEN isfinite(vertical_rate) THEN vertical_rate END AS vertical_rate,
        CASE WHEN isfinite(track) THEN track END AS track,
        CASE WHEN isfinite(specific_humidity) THEN specific_humidity END AS specific_humidity,
        CASE WHEN isfinite(u_component_of_wind) THEN u_component_of_wind END AS u,
        CASE WHEN isfinite(v_component_of_wind) THEN v_component_of_wind END AS v
    FROM trajectory_points
)
