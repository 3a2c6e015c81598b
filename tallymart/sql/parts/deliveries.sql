-- Per delivery folder: first sighting of any file and of each required file.
named AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS delivery,
           regexp_extract(path, '([^/]*)$', 1) AS file, arrived_at
    FROM feed_drops
),
arrivals AS (
    SELECT delivery, min(arrived_at) AS first_seen,
           min(arrived_at) FILTER (WHERE file = 'confirmed.csv') AS c,
           min(arrived_at) FILTER (WHERE file = 'deaths.csv') AS d,
           min(arrived_at) FILTER (WHERE file = 'recovered.csv') AS r
    FROM named GROUP BY delivery
),
status AS (
    SELECT delivery, first_seen,
           CASE WHEN c IS NOT NULL AND d IS NOT NULL AND r IS NOT NULL THEN greatest(c, d, r) END AS last_required,
           CAST((c IS NULL)::INT + (d IS NULL)::INT + (r IS NULL)::INT AS INT) AS missing
    FROM arrivals
)
