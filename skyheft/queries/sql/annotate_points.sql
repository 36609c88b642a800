-- uses: ordered_points
SELECT flight_id, n AS point_number, point_seq, t / 1e6 AS epoch_seconds, gap AS gap_seconds,
    (lead(groundspeed) OVER w - groundspeed) / nullif(gap, 0) AS acceleration,
    stage AS climb_stage, phase, phase <> lag(phase) OVER w AS phase_changed,
    CASE WHEN t <= min(t) OVER flight + 600000000 THEN 'departure'
         WHEN t >= max(t) OVER flight - 600000000 THEN 'arrival' END AS segment
FROM ordered_points
WINDOW flight AS (PARTITION BY flight_id), w AS (PARTITION BY flight_id ORDER BY n)
