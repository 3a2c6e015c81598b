WITH cols AS (
    SELECT replace(table_name, 'feed_', '') AS feed, ordinal_position, column_name,
           CASE WHEN column_name IN ('province_state', 'country_region', 'lat', 'long') THEN NULL ELSE
               make_date(
                   CAST(regexp_extract(column_name, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT)
                       + CASE WHEN CAST(regexp_extract(column_name, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT) >= 69
                              THEN 1900 ELSE 2000 END,
                   CAST(regexp_extract(column_name, '^d_(\d+)_(\d+)_(\d+)$', 1) AS INT),
                   CAST(regexp_extract(column_name, '^d_(\d+)_(\d+)_(\d+)$', 2) AS INT)) END AS day
    FROM information_schema.columns
    WHERE table_name IN ('feed_confirmed', 'feed_deaths', 'feed_recovered')
),
shape AS (
    SELECT feed, CAST(count(*) AS INT) AS n_columns, CAST(count(day) AS INT) AS n_days,
           min(day) AS first_day, max(day) AS last_day, list(column_name ORDER BY ordinal_position) AS column_names
    FROM cols GROUP BY feed
),
counts AS (
    SELECT 'confirmed' AS feed, CAST(count(*) AS BIGINT) AS n_rows FROM feed_confirmed
    UNION ALL SELECT 'deaths', CAST(count(*) AS BIGINT) FROM feed_deaths
    UNION ALL SELECT 'recovered', CAST(count(*) AS BIGINT) FROM feed_recovered
)
SELECT c.feed, c.n_rows, s.n_columns, s.n_days, s.first_day, s.last_day, s.column_names
FROM counts c JOIN shape s USING (feed)
