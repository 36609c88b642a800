-- uses: detours
SELECT row_number() OVER (ORDER BY flown_distance_over_great_circle DESC, flight_id)::INT AS detour_rank, *
FROM detours
QUALIFY detour_rank <= 10
