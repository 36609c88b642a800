-- uses: annotate_points
SELECT flight_id, count(*) FILTER (phase_changed) AS total_phase_transitions FROM annotate_points GROUP BY flight_id
