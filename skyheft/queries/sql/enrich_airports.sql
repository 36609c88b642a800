WITH places AS (
    SELECT ident, gps_code,
        CASE WHEN isfinite(latitude_deg) THEN latitude_deg END AS latitude,
        CASE WHEN isfinite(longitude_deg) THEN longitude_deg END AS longitude,
        CASE WHEN isfinite(elevation_ft) THEN elevation_ft END AS elevation
    FROM airports
), fallbacks AS (
    SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY gps_code ORDER BY ident) = 1
)
SELECT flight_id, adep, ades,
    coalesce(adep_main.latitude, adep_other.latitude) AS latitude_adep,
    coalesce(adep_main.longitude, adep_other.longitude) AS longitude_adep,
    coalesce(adep_main.elevation, adep_other.elevation, 0) AS elevation_ft_adep,
    coalesce(ades_main.latitude, ades_other.latitude) AS latitude_ades,
    coalesce(ades_main.longitude, ades_other.longitude) AS longitude_ades,
    coalesce(ades_main.elevation, ades_other.elevation, 0) AS elevation_ft_ades
FROM flights
LEFT JOIN places adep_main ON adep_main.ident = adep
LEFT JOIN fallbacks adep_other ON adep_other.gps_code = adep
LEFT JOIN places ades_main ON ades_main.ident = ades
LEFT JOIN fallbacks ades_other ON ades_other.gps_code = ades
