-- uses: detours
SELECT 'detour' AS name, flown_distance_over_great_circle AS x, 30 AS bins FROM detours
