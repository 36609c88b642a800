-- The bins of each name in a table "samples" (name, x, bins), empty ones included.
WITH ranges AS (
    SELECT name, bins, min(x) AS lo, max(x) AS hi FROM samples WHERE x IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT name, count(x) AS n,
        CASE WHEN hi = lo THEN 1 ELSE least(bins, greatest(1, ceil(bins * (x - lo) / (hi - lo)))) END AS bin
    FROM samples
    JOIN ranges USING (name, bins)
    GROUP BY ALL
)
SELECT name, bin::INT AS bin_number, lo + (bin - 1) * (hi - lo) / bins AS lower_edge,
    lo + bin * (hi - lo) / bins AS upper_edge, coalesce(n, 0) AS flight_count
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM ranges)
LEFT JOIN counts USING (name, bin)
