-- uses: summarize_flights
WITH reports AS (
    SELECT flight_id, dense_rank() OVER (ORDER BY source_date DESC) <= 7 AS is_new FROM trajectory_points
), changes AS (
    SELECT flight_id,
        CASE WHEN NOT bool_or(is_new) THEN 'unchanged' WHEN count(*) FILTER (NOT is_new) >= 2 THEN 'updated'
             ELSE 'inserted' END AS change_kind
    FROM reports
    GROUP BY flight_id
)
SELECT * FROM changes JOIN summarize_flights USING (flight_id)
