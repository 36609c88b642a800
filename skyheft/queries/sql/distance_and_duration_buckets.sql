-- uses: clean_flights as listed
SELECT flight_id,
    CASE WHEN d > 2700 THEN 'long' WHEN d > 1000 THEN 'medium' WHEN d > 0 THEN 'short' END AS distance_category,
    CASE WHEN d BETWEEN 0 AND 500 * d_buckets
        THEN least(floor(d / 500) + 1, d_buckets) ELSE 0 END::BIGINT AS distance_bucket,
    CASE WHEN m BETWEEN 0 AND 30 * m_buckets THEN least(floor(m / 30) + 1, m_buckets) ELSE 0 END::BIGINT
        AS flight_minus_taxiout_duration_bucket,
    CASE WHEN v >= 0 THEN floor(v / 0.5) + 1 END::BIGINT AS flown_velocity_bucket
FROM (
    SELECT flight_id, flown_distance AS d, d / nullif(flight_duration, 0) AS v,
        CASE WHEN flight_duration < taxiout_time THEN 0 ELSE flight_duration - taxiout_time END AS m,
        floor(quantile_cont(d, 0.999) OVER () / 500) + 1 AS d_buckets,
        floor(quantile_cont(m, 0.999) OVER () / 30) + 1 AS m_buckets
    FROM listed
)
