-- uses: flights_with_aircraft
UNPIVOT (
    SELECT 30 AS bins, flight_duration, taxiout_time, flown_distance, oew, mtow, range_nm, mtow - oew AS mtow_oew_diff,
        flown_distance / nullif(flight_duration, 0) AS flown_velocity,
        flown_distance / nullif(range_nm, 0) AS flown_distance_pct_range
    FROM flights_with_aircraft
) ON COLUMNS(* EXCLUDE (bins)) INTO NAME name VALUE x
