-- uses: clean_points
SELECT point_seq, flight_id,
    sqrt(u * u + v * v) AS wind_speed,
    (degrees(atan2(v + 0.0, u + 0.0)) + 360) % 360 AS wind_direction,
    (270 - degrees(atan2(u + 0.0, v + 0.0))) % 360 AS wind_bearing,
    ((track - wind_direction + 180) % 360 + 360) % 360 - 180 AS relative_wind_angle,
    wind_speed * cos(radians(relative_wind_angle)) AS headwind_tailwind,
    wind_speed * sin(radians(relative_wind_angle)) AS crosswind
FROM clean_points
