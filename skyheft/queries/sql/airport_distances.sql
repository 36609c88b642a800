-- uses: enrich_airports
-- Flights with the kilometres and the drop in elevation between their airports.
SELECT *, elevation_ft_adep - elevation_ft_ades AS adep_ades_elevation_ft_diff,
    2 * 6371 * asin(sqrt(
        sin(radians(latitude_ades - latitude_adep) / 2) ^ 2
        + cos(radians(latitude_adep)) * cos(radians(latitude_ades))
            * sin(radians(longitude_ades - longitude_adep) / 2) ^ 2
    )) AS airport_km
FROM enrich_airports
